"""Numbering the rows of a finished report.

Published documents are numbered 0..n-1 in a defined order. Reports are
aggregates with a handful of rows (types x kinds, push types x OS versions), so
a single ordered window is cheap here; never use this on a base table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "doc_id") -> DataFrame:
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
