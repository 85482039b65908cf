"""Counts per label with labels that must always appear."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def counts_with_labels(
    df: DataFrame,
    label: str,
    count_name: str,
    required: Sequence[str] = (),
    distinct_of: str | None = None,
    groups: Sequence[str] = (),
    group_values: DataFrame | None = None,
) -> DataFrame:
    """Rows per (groups, non-NULL label) with their row count, or with the number of distinct
    non-NULL ``distinct_of`` values; ``required`` labels that do not occur get a 0 row.

    The required labels are added as a tiny union before the one aggregation,
    so no second pass or join is needed. With ``groups``, the required labels
    are added for every group in ``group_values`` (default: the groups in ``df``).
    """
    value = F.col(distinct_of) if distinct_of is not None else F.lit(None)
    present = (
        df.where(F.col(label).isNotNull())
        .select(*groups, label, value.alias("__v"), F.lit(1).alias("__n"))
    )
    if required:
        labels = F.explode(F.array(*[F.lit(r) for r in required])).alias(label)
        if groups:
            source = group_values if group_values is not None else df.select(*groups).distinct()
            seeds = source.select(*groups, labels)
        else:
            seeds = df.sparkSession.range(1).select(labels)
        seeds = seeds.select(*groups, label, F.lit(None).alias("__v"), F.lit(0).alias("__n"))
        present = present.unionByName(seeds)
    if distinct_of is not None:
        agg = F.count_distinct(F.when(F.col("__n") == 1, F.col("__v")))
    else:
        agg = F.sum("__n")
    return present.groupBy(*groups, label).agg(agg.cast(T.LongType()).alias(count_name))
