"""Stacking sources with a priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinderlens.operators.dedup import first_per_key

_SOURCE = "__source"


def union_by_priority(frames: Sequence[DataFrame], keys: Sequence[str], within: Sequence[Column] = ()) -> DataFrame:
    """Per key, the row of the earliest frame that has the key; ``within`` orders the rows of
    one frame and must break its ties. One shuffle on ``keys`` whatever the number of frames."""
    stacked = None
    for rank, df in enumerate(frames):
        tagged = df.withColumn(_SOURCE, F.lit(rank))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return first_per_key(stacked, keys, [F.col(_SOURCE).asc(), *within]).drop(_SOURCE)
