"""Each user's affiliated center, and user counts by type and center bucket.

A user can be linked to centers as an admin (admin link), a teacher (an
employment of their teacher profile) or a parent (an enrollment of a child of
their parent profile). Links to missing centers, teachers, children or parents
are dropped first; approval and leaving dates do not matter. The admin role
beats the teacher role, which beats the parent role; within a role the lowest
admin-link id, the highest employment id, or the lowest child id and then
enrollment id wins.

The three role link sets are stacked by priority and ranked with one window
per user, so the ranking is a single shuffle on ``user_id`` that carries ids only.
The details of the chosen centers are attached afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.functions.dates import month_start
from kinderlens.operators.joins import broadcast_if_small
from kinderlens.operators.union import union_by_priority
from kinderlens.plans.centers import unique_centers, with_bucket
from kinderlens.plans.extracts import extract_users

AFFILIATION_COLUMNS = ("user_id", "center_id", "name", "kind", "type__name", "status",
                       "address__country__alpha2")

def admin_links(tables) -> DataFrame:
    return tables.center_admins.where(F.col("center_id").isNotNull()).select(
        "user_id", "center_id", F.col("id").alias("admin_id"))


def teacher_links(tables) -> DataFrame:
    teachers = tables.teachers.select(F.col("id").alias("teacher_id"), "user_id")
    return tables.employments.where(F.col("center_id").isNotNull()).join(teachers, "teacher_id").select(
        "user_id", "center_id", F.col("id").alias("employment_id"))


def parent_links(tables) -> DataFrame:
    child_parent = tables.children.select(F.col("id").alias("child_id"), "parent_id").join(
        tables.parents.select(F.col("id").alias("parent_id"), "user_id"), "parent_id")
    return tables.enrollments.where(F.col("center_id").isNotNull()).select(
        F.col("id").alias("enrollment_id"), "child_id", "center_id"
    ).join(child_parent, "child_id").select("user_id", "center_id", "child_id", "enrollment_id")


def user_affiliation(tables, centers: DataFrame | None = None, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """One row per user with a link to a known center: that center and its details.

    Center ids and details have one row per center. When the measured number of centers
    allows, they are broadcast, so neither the role links nor the users (with one center
    holding a large share of them) are shuffled by center.
    """
    centers = centers if centers is not None else unique_centers(tables)
    details = centers.select("center_id", "name", "kind", "type__name", "status", "address__country__alpha2")
    n_centers = tables.row_count("centers")
    ids = broadcast_if_small(tables.centers.select(F.col("id").alias("center_id")), n_centers, settings.broadcast_rows)

    def known(links: DataFrame) -> DataFrame:
        return links.join(ids, "center_id", "left_semi")

    best = union_by_priority(
        [known(admin_links(tables)), known(teacher_links(tables)), known(parent_links(tables))],
        ["user_id"],
        [
            F.col("admin_id").asc_nulls_last(),
            F.col("employment_id").desc_nulls_last(),
            F.col("child_id").asc_nulls_last(),
            F.col("enrollment_id").asc_nulls_last(),
        ],
    )
    details = broadcast_if_small(details, n_centers, settings.broadcast_rows)
    return best.select("user_id", "center_id").join(details, "center_id").select(*AFFILIATION_COLUMNS)


def users_with_bucket(tables, affiliation: DataFrame | None = None,
                      settings: ReportSettings = DEFAULTS, users: DataFrame | None = None) -> DataFrame:
    """Users (with a known own country) and the bucket of their affiliated center; users
    without an affiliation are foreign."""
    affiliation = affiliation if affiliation is not None else user_affiliation(tables, settings=settings)
    users = users if users is not None else extract_users(tables)
    aff = affiliation.select("user_id", F.col("kind").alias("center_kind"), "address__country__alpha2")
    joined = users.join(aff, "user_id", "left")
    return with_bucket(joined, settings, kind="center_kind")


def user_count(tables, affiliation: DataFrame | None = None, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Users per (type, bucket); NULL types and domestic users of a center without kind are left out."""
    return (
        users_with_bucket(tables, affiliation, settings)
        .where(F.col("type").isNotNull() & F.col("bucket").isNotNull())
        .groupBy("type", F.col("bucket").alias("kind"))
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def user_count_by_join_month(tables, affiliation: DataFrame | None = None,
                             settings: ReportSettings = DEFAULTS) -> DataFrame:
    return (
        users_with_bucket(tables, affiliation, settings)
        .where(F.col("type").isNotNull() & F.col("bucket").isNotNull())
        .groupBy(month_start(F.col("date_joined")).alias("join_month"), "type", F.col("bucket").alias("kind"))
        .agg(F.count(F.lit(1)).alias("user_count"))
    )
