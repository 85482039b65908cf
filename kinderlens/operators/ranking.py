"""Top-k selection.

``top_k`` is planned as ``TakeOrderedAndProject``: each task keeps its own k
best rows and a single merge sees at most k rows per task, so the cost does not
grow with the input beyond one pass. ``top_k_per_group`` ranks the rows of each
group in ``parts`` tasks first and their best rows together afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_PART = "__part"


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """The ``k`` first rows under ``order`` (all rows, unordered, when ``k`` is None)."""
    if k is None:
        return df
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int | None, order: Sequence[Column], parts: int = 32) -> DataFrame:
    """The ``k`` first rows of each group under ``order``, which must break all ties."""
    if k is None:
        return df

    def first(rows: DataFrame, *within: Column | str) -> DataFrame:
        return rows.withColumn(_RANK, F.row_number().over(Window.partitionBy(*groups, *within).orderBy(*order))).where(F.col(_RANK) <= k).drop(_RANK)

    part = F.pmod(F.xxhash64(*[c for c in df.columns if c not in groups]), F.lit(parts))
    return first(first(df.withColumn(_PART, part), _PART).drop(_PART))
