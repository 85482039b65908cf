"""Active users, devices and new-user cohorts.

*Recent* users are users with a known own country whose last log-in is on or
after the window start (first day of the month before the run date, 00:00),
with no upper bound. An active user is a recent user who administers a center
active on the run day, holds an employment with an approval date, or has a
child with an enrollment with an approval date. Users are counted by their
account type, not by the role that qualified them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.config import COHORT_TYPES, DEFAULTS, ReportSettings
from kinderlens.functions.dates import month_start, previous_month_start, window_start
from kinderlens.functions.labels import platform_label
from kinderlens.operators.joins import keep_matching
from kinderlens.operators.labels import counts_with_labels
from kinderlens.operators.ranking import top_k_per_group
from kinderlens.plans.activity import active_center_details, center_event_counts, restrict_to_days
from kinderlens.plans.affiliation import users_with_bucket
from kinderlens.plans.extracts import country_codes, extract_users


def recent_users(tables, as_of: dt.date) -> DataFrame:
    users = tables.accounts.join(country_codes(tables), "country_id", "inner")
    return users.where(F.col("last_login") >= window_start(as_of)).select(
        F.col("id").alias("user_id"), "type", "last_login"
    )


def admin_user_ids(tables, active_details: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Users linked as admin to an active center (the capped active set is broadcast)."""
    links = keep_matching(tables.center_admins, active_details, "center_id",
                          bounded_rows=settings.max_centers, broadcast_rows=settings.broadcast_rows)
    return links.select("user_id")


def teacher_user_ids(tables) -> DataFrame:
    """Users with a teacher profile holding an employment with an approval date."""
    approved = tables.employments.where(F.col("date_approved").isNotNull()).select("teacher_id")
    return keep_matching(tables.teachers, approved, "id", "teacher_id").select("user_id")


def parent_user_ids(tables) -> DataFrame:
    """Users with a parent profile whose child has an enrollment with an approval date."""
    approved = tables.enrollments.where(F.col("date_approved").isNotNull()).select("child_id")
    kids = keep_matching(tables.children, approved, "id", "child_id").select("parent_id")
    return keep_matching(tables.parents, kids, "id", "parent_id").select("user_id")


def _recent_with(tables, as_of: dt.date, ids: DataFrame) -> DataFrame:
    return keep_matching(recent_users(tables, as_of), ids, "user_id").select("user_id", "type")


def active_admins(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                  details: DataFrame | None = None) -> DataFrame:
    details = details if details is not None else active_center_details(tables, log, as_of, settings)
    return _recent_with(tables, as_of, admin_user_ids(tables, details, settings))


def active_teachers(tables, as_of: dt.date) -> DataFrame:
    return _recent_with(tables, as_of, teacher_user_ids(tables))


def active_parents(tables, as_of: dt.date) -> DataFrame:
    return _recent_with(tables, as_of, parent_user_ids(tables))


def active_users(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                 details: DataFrame | None = None) -> DataFrame:
    """Each active user once (``user_id, type``): one semi join of the recent users against
    the stacked role id sets, so a user qualifying in several roles is kept once."""
    details = details if details is not None else active_center_details(tables, log, as_of, settings)
    ids = admin_user_ids(tables, details, settings).unionByName(teacher_user_ids(tables)).unionByName(
        parent_user_ids(tables)
    )
    return _recent_with(tables, as_of, ids)


def active_user(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                details: DataFrame | None = None) -> DataFrame:
    """Active users per non-NULL account type."""
    users = active_users(tables, log, as_of, settings, details)
    return users.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("active_user_count")
    )


def active_user_by_bucket(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                          affiliation: DataFrame | None = None, details: DataFrame | None = None) -> DataFrame:
    users = active_users(tables, log, as_of, settings, details).where(F.col("type").isNotNull())
    bucketed = users_with_bucket(tables, affiliation, settings, users=users)
    return (
        bucketed.where(F.col("bucket").isNotNull())
        .groupBy("type", F.col("bucket").alias("kind"))
        .agg(F.count(F.lit(1)).alias("active_user_count"))
    )


def device_platforms(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    return tables.push_devices.select(
        "id", "push_type", platform_label("push_type", settings.ios_push_type).alias("platform")
    )


def device_counts(devices: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Devices per stored (push type, OS version), labelled after grouping; keeps ``push_type``
    so the published documents can be numbered by it."""
    grouped = (
        devices.where(F.col("push_type").isNotNull() & F.col("os").isNotNull())
        .groupBy("push_type", "os")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grouped.select(
        "push_type",
        platform_label("push_type", settings.ios_push_type).alias("platform"),
        F.col("os").alias("version"),
        "count",
    )


def device_ver(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """All devices per push type and OS version, then labelled ios/android; an
    (android, version) pair can appear once per android push type."""
    return device_counts(tables.push_devices, settings).select(
        F.col("platform").alias("os"), "version", "count"
    )


def device_ver_active_users(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                            details: DataFrame | None = None) -> DataFrame:
    users = active_users(tables, log, as_of, settings, details).where(F.col("type").isNotNull())
    devices = keep_matching(tables.push_devices, users, "user_id")
    return device_counts(devices, settings).select(F.col("platform").alias("os"), "version", "count")


def new_user_cohort(tables, as_of: dt.date, user_type: str, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Users of ``user_type`` whose own country is the home country and who joined on or after
    the window start."""
    return extract_users(tables).where(
        (F.col("type") == F.lit(user_type))
        & (F.col("alpha2") == F.lit(settings.home_country))
        & (F.col("date_joined") >= window_start(as_of))
    )


def new_user_counts(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """The cohort sizes of every followed type, 0 included, in one pass over the users."""
    newcomers = extract_users(tables).where(
        F.col("type").isin(*COHORT_TYPES)
        & (F.col("alpha2") == F.lit(settings.home_country))
        & (F.col("date_joined") >= window_start(as_of))
    )
    return counts_with_labels(
        newcomers.select(F.col("type").alias("user_type")), "user_type", "new_user_count",
        required=list(COHORT_TYPES),
    )


def active_user_daily(tables, log: DataFrame, settings: ReportSettings = DEFAULTS, days=None) -> DataFrame:
    """``active_user`` for many days at once: (log_date, type, active_user_count).

    ``days`` chooses the days (see ``activity.restrict_to_days``); by default every filed day.

    A user is active on day d when recently logged in for d (last log-in on or
    after the first day of the month before d) and either holds an approved
    teacher or parent membership (does not depend on d) or administers a center
    active on d. Because window starts are month starts, "recent for d" is
    "log-in month >= start month of d": the teacher/parent users are reduced to
    counts per (type, log-in month) and each count is spread over the start
    months it covers, so no day is ever paired with every user. Only the
    admins of each day's active centers are handled per (day, user).
    """
    eligible = tables.accounts.join(country_codes(tables), "country_id", "inner").where(
        F.col("type").isNotNull() & F.col("last_login").isNotNull()
    ).select(F.col("id").alias("user_id"), "type", "last_login")
    log, days = restrict_to_days(log, days)
    days = days.withColumn("start_month", previous_month_start(F.col("log_date")))
    bounds = days.agg(F.min("start_month").alias("lo"), F.max("start_month").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return log.sparkSession.createDataFrame([], "log_date date, type string, active_user_count bigint")

    member_ids = teacher_user_ids(tables).unionByName(parent_user_ids(tables))
    members = keep_matching(eligible, member_ids, "user_id")
    per_month = members.groupBy("type", month_start(F.col("last_login")).alias("login_month")).agg(
        F.count(F.lit(1)).alias("n"))
    reach = F.least(F.col("login_month"), F.lit(bounds["hi"]))
    spread = per_month.where(F.col("login_month") >= F.lit(bounds["lo"])).select(
        "type", "n",
        F.explode(F.sequence(F.lit(bounds["lo"]), reach, F.expr("INTERVAL 1 MONTH"))).alias("start_month"),
    ).groupBy("type", "start_month").agg(F.sum("n").alias("n"))
    member_counts = days.join(spread, "start_month", "inner").select("log_date", "type", "n")

    capped = top_k_per_group(center_event_counts(log, settings), ["log_date"], settings.max_centers,
                             [F.desc("event_count"), F.asc("center")])
    known = keep_matching(capped, tables.centers, "center", "id").select(
        "log_date", F.col("center").alias("center_id"))
    admins = tables.center_admins.join(known, "center_id", "inner").select("log_date", "user_id").distinct()
    admin_only = admins.join(member_ids.select("user_id"), "user_id", "left_anti").join(eligible, "user_id")
    admin_counts = (
        admin_only.join(days, "log_date")
        .where(F.col("last_login") >= F.col("start_month").cast("timestamp_ntz"))
        .groupBy("log_date", "type").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        member_counts.unionByName(admin_counts)
        .groupBy("log_date", "type").agg(F.sum("n").cast("bigint").alias("active_user_count"))
        .where(F.col("active_user_count") > 0)
    )
