"""Keeping one whole row per key, chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row; the reports need a defined survivor
(the newest employment, the lowest enrollment id, ...). ``row_number`` over a
window partitioned by the key gives it. Spark plans the ``rn = 1`` filter as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task already
drops all but its best row per key before anything is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``; ``order`` must break all ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
