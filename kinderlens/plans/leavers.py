"""Newcomers who already left.

New domestic teachers (and parents) of the window are followed into their
employments (and their children's enrollments). An employment or enrollment
*left* when it is not approved (``is_approved`` false; NULL is not false) and
its ``date_left`` is on or after the window start. A later or current
membership does not cancel it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.functions.dates import window_start
from kinderlens.operators.dedup import first_per_key
from kinderlens.operators.joins import keep_matching
from kinderlens.plans.extracts import CHILD_COLUMNS, EMPLOYMENT_COLUMNS, ENROLLMENT_COLUMNS, extract_employments
from kinderlens.plans.users import new_user_cohort


def _left_since(as_of: dt.date):
    return (F.col("is_approved") == F.lit(False)) & (F.col("date_left") >= window_start(as_of))


def left_teacher(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Per new teacher, the left employment with the highest id."""
    cohort = new_user_cohort(tables, as_of, "teacher", settings)
    left = keep_matching(extract_employments(tables).where(_left_since(as_of)), cohort, "user_id")
    return first_per_key(left, ["user_id"], [F.desc("id")]).select(*EMPLOYMENT_COLUMNS)


def candidate_children(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Children (``id, parent_id, date_birth, gender``) of the new parents' parent profiles."""
    cohort = new_user_cohort(tables, as_of, "parent", settings)
    profiles = keep_matching(tables.parents, cohort, "user_id")
    return keep_matching(tables.children, profiles, "parent_id", "id")


def left_child(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Per candidate child, the left enrollment with the lowest id."""
    kids = candidate_children(tables, as_of, settings)
    left = keep_matching(tables.enrollments.where(_left_since(as_of)), kids, "child_id", "id")
    return first_per_key(left, ["child_id"], [F.asc("id")]).select(*ENROLLMENT_COLUMNS)


def left_parent(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                children_left: DataFrame | None = None) -> DataFrame:
    """Per new parent with a departed child, that user's departed child with the lowest id."""
    children_left = children_left if children_left is not None else left_child(tables, as_of, settings)
    kids = keep_matching(candidate_children(tables, as_of, settings), children_left, "id", "child_id")
    with_user = kids.join(tables.parents.select(F.col("id").alias("parent_id"), "user_id"), "parent_id")
    best = first_per_key(with_user, ["user_id"], [F.asc("id")])
    return best.select(F.col("id").alias("child_id"), *CHILD_COLUMNS[1:])


def monthly_leavers(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Three rows: the number of leaving teachers, children and parents (0 included)."""
    children_left = left_child(tables, as_of, settings)
    parts = [
        ("teacher", left_teacher(tables, as_of, settings)),
        ("child", children_left),
        ("parent", left_parent(tables, as_of, settings, children_left)),
    ]
    rows = None
    for kind, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("leaver_count")).select(
            F.lit(kind).alias("leaver_kind"), F.col("leaver_count").cast("bigint")
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
