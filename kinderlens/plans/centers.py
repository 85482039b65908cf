"""Centers: one row each, their country and report bucket, and counts.

A center can have zero, one or several address rows (exact repeats included).
Its country is the alpha2 of the address whose (alpha2, state, city) sorts
first ascending, NULLs last; no address, or a NULL or unknown country id,
gives a NULL country, which buckets as foreign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.functions.dates import month_start
from kinderlens.functions.labels import bucket
from kinderlens.operators.dedup import first_per_key
from kinderlens.operators.joins import keep_matching
from kinderlens.plans.extracts import addresses_with_country

UNIQUE_CENTER_COLUMNS = ("center_id", "created", "name", "kind", "type__name", "status",
                         "address__country__alpha2")


def center_countries(tables, center_ids: DataFrame | None = None, bounded_rows: int | None = None,
                     broadcast_rows: int = 1_000_000) -> DataFrame:
    """``center_id, address__country__alpha2`` for every center that has an address row.

    With ``center_ids`` only those centers' addresses are considered, before
    the per-center ordering.
    """
    addr = addresses_with_country(tables)
    if center_ids is not None:
        addr = keep_matching(addr, center_ids, "center_id", bounded_rows=bounded_rows,
                             broadcast_rows=broadcast_rows)
    chosen = first_per_key(
        addr,
        ["center_id"],
        [F.col("alpha2").asc_nulls_last(), F.col("state").asc_nulls_last(), F.col("city").asc_nulls_last()],
    )
    return chosen.select("center_id", F.col("alpha2").alias("address__country__alpha2"))


def unique_centers(tables) -> DataFrame:
    """One row per center with type name, status and the chosen address's country."""
    centers = tables.centers.select(
        F.col("id").alias("center_id"), "created", "name", "kind",
        F.col("type_name").alias("type__name"), "status",
    )
    return centers.join(center_countries(tables), "center_id", "left").select(*UNIQUE_CENTER_COLUMNS)


def with_bucket(df: DataFrame, settings: ReportSettings = DEFAULTS, kind: str = "kind",
                country: str = "address__country__alpha2", name: str = "bucket") -> DataFrame:
    return df.withColumn(name, bucket(kind, country, settings.home_country, settings.foreign_label))


def center_bucket(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Each center's bucket: its kind if domestic, else the foreign label; NULL for a domestic
    center without kind."""
    return with_bucket(unique_centers(tables), settings).select("center_id", "bucket")


def center_count(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Centers per bucket, whatever their status; domestic centers without kind are left out."""
    return (
        with_bucket(unique_centers(tables), settings)
        .where(F.col("bucket").isNotNull())
        .groupBy(F.col("bucket").alias("kind"))
        .agg(F.count(F.lit(1)).alias("center_count"))
    )


def center_count_by_created_month(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    return (
        with_bucket(unique_centers(tables), settings)
        .where(F.col("bucket").isNotNull())
        .groupBy(month_start(F.col("created")).alias("created_month"), F.col("bucket").alias("kind"))
        .agg(F.count(F.lit(1)).alias("center_count"))
    )


def center_membership_counts(tables) -> DataFrame:
    """Per center: distinct admins, currently employed teachers and currently enrolled children.

    "Current" means ``is_approved`` true and no ``date_left``. Each count is a
    distinct count per center; Spark pre-aggregates the (center, member) pairs
    before the center-keyed shuffle, so a very busy center does not land its
    raw rows in one task.
    """
    centers = tables.centers.select(F.col("id").alias("center_id"))
    admins = (
        tables.center_admins.where(F.col("center_id").isNotNull())
        .groupBy("center_id").agg(F.count_distinct("user_id").alias("admin_count"))
    )
    current = F.col("is_approved") & F.col("date_left").isNull()
    teachers = (
        tables.employments.where(current & F.col("center_id").isNotNull())
        .join(tables.teachers.select(F.col("id").alias("teacher_id"), F.col("user_id")), "teacher_id")
        .groupBy("center_id").agg(F.count_distinct("user_id").alias("teacher_count"))
    )
    children = keep_matching(
        tables.enrollments.where(current & F.col("center_id").isNotNull()),
        tables.children, "child_id", "id",
    ).groupBy("center_id").agg(F.count_distinct("child_id").alias("child_count"))
    out = centers.join(admins, "center_id", "left").join(teachers, "center_id", "left").join(children, "center_id", "left")
    return out.select(
        "center_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("admin_count", "teacher_count", "child_count")],
    )
