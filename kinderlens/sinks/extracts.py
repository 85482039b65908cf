"""Writing an extract as ordered files.

The rows are range-partitioned on the order and sorted within each partition,
so reading the part files in name order returns the rows in order, without
funnelling the whole extract through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_ordered(df: DataFrame, path: str, order: Sequence[Column]) -> str:
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    return path
