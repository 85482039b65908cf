"""Key filters between tables.

``keep_matching`` is a left-semi join: it never multiplies the filtered rows.
Callers pass distinct keys wherever one key can be hot (center ids), so the
key side of a shuffled semi join is never skewed.
A key set is shipped to every executor (broadcast) only when its size is
bounded by construction (``bounded_rows``, e.g. a capped top-k) and below
``broadcast_rows``; otherwise the join is left to the planner, where adaptive
execution still broadcasts a side whose measured size is small, and splits
skewed partitions of the probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_matching(
    df: DataFrame,
    keys: DataFrame,
    left_col: str,
    right_col: str | None = None,
    bounded_rows: int | None = None,
    broadcast_rows: int = 1_000_000,
    how: str = "left_semi",
) -> DataFrame:
    right_col = right_col or left_col
    right = keys.select(F.col(right_col).alias("__key"))
    if bounded_rows is not None and bounded_rows <= broadcast_rows:
        right = F.broadcast(right)
    return df.join(right, df[left_col] == right["__key"], how)


def known_key_set(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column``, as a one-column DataFrame named ``column``."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def broadcast_if_small(df: DataFrame, rows: int, broadcast_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within ``broadcast_rows``;
    otherwise leave it to a shuffle join, where adaptive execution splits skewed keys."""
    return F.broadcast(df) if rows <= broadcast_rows else df


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by: list[str], buckets: int = 32,
                hot_rows: int = 1_000_000) -> DataFrame:
    """Inner equi-join on ``key`` that splits the hot keys of ``big`` over ``buckets`` tasks.

    Keys of ``big`` holding at least ``hot_rows`` rows are found first (a
    partially aggregated count). There are at most ``rows(big) / hot_rows`` of
    them, so that set is broadcast. Rows of hot keys get a salt from a hash of
    ``spread_by`` (deterministic, so a retried task sends each row to the same
    place) and only the ``small`` rows of hot keys are repeated once per salt;
    every other key joins as usual with salt 0.
    """
    hot = (
        big.groupBy(F.col(key).alias("__hk")).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= hot_rows).select("__hk", F.lit(True).alias("__hot"))
    )
    hot = F.broadcast(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    salted_big = (
        big.join(hot, big[key] == hot["__hk"], "left").drop("__hk")
        .withColumn("__salt", F.when(F.col("__hot"), salt).otherwise(F.lit(0).cast("long"))).drop("__hot")
    )
    every_salt = F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    salted_small = (
        small.join(hot, small[key] == hot["__hk"], "left").drop("__hk")
        .withColumn("__salt", F.explode(F.when(F.col("__hot"), every_salt).otherwise(F.array(F.lit(0).cast("long")))))
        .drop("__hot")
    )
    return salted_big.join(salted_small, [key, "__salt"], "inner").drop("__salt")
