"""Reports over the daily activity log.

A center is *active* on a day when the log filed under that day has a
content-creating event for it: menu in (report, album, notice) and action
create, compared exactly. The log is the largest table and one center can
hold a large share of it, so every report here filters and projects first and
aggregates with Spark's map-side partial aggregation; no raw log row is ever
shuffled by center.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.functions.dates import dated_name, month_start, previous_month_start
from kinderlens.operators.counting import count_by
from kinderlens.operators.joins import broadcast_if_small, keep_matching
from kinderlens.operators.labels import counts_with_labels
from kinderlens.operators.ranking import top_k, top_k_per_group
from kinderlens.plans.centers import center_countries, with_bucket
from kinderlens.plans.extracts import CENTER_DETAIL_COLUMNS, extract_center_details

LOG_COLUMNS = ("log_date", "event_time", "center", "user_id", "menu", "action", "platform")
VISIT_ROWS_PER_TASK = 200_000


def is_content_event(settings: ReportSettings = DEFAULTS) -> Column:
    return F.col("menu").isin(*settings.content_menus) & (F.col("action") == F.lit(settings.content_action))


def content_events(log: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Qualifying rows with a center; repeats kept (each repeat counts)."""
    return log.where(is_content_event(settings) & F.col("center").isNotNull())


def center_event_counts(log: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Qualifying events per (log_date, center) over the whole log, no cap."""
    return (
        content_events(log, settings)
        .groupBy("log_date", "center")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def active_center_ids(log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Centers with qualifying events on ``as_of``, busiest first (ties: lower id), at most
    ``max_centers``. Ids need not be known centers."""
    day = content_events(log.where(F.col("log_date") == F.lit(as_of)), settings)
    counts = day.groupBy(F.col("center").alias("center_id")).agg(F.count(F.lit(1)).alias("event_count"))
    return top_k(counts, settings.max_centers, [F.desc("event_count"), F.asc("center_id")])


def active_center_details(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                          active_ids: DataFrame | None = None) -> DataFrame:
    """Details and chosen country of each active center that is a known center.

    The active id set is capped by ``max_centers``, so when that cap is below
    ``broadcast_rows`` the ids are broadcast to filter both the centers and
    their addresses before the per-center address choice.
    """
    ids = active_ids if active_ids is not None else active_center_ids(log, as_of, settings)
    bound = settings.max_centers
    details = extract_center_details(tables, ids, bounded_rows=bound, broadcast_rows=settings.broadcast_rows)
    countries = center_countries(tables, ids, bounded_rows=bound, broadcast_rows=settings.broadcast_rows)
    return details.join(countries, "center_id", "left").select(
        "center_id", *CENTER_DETAIL_COLUMNS, "address__country__alpha2"
    )


def active_center(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                  details: DataFrame | None = None) -> DataFrame:
    """Active centers per domestic kind, plus the foreign label, which is present even at 0."""
    details = details if details is not None else active_center_details(tables, log, as_of, settings)
    return counts_with_labels(
        with_bucket(details, settings).select(F.col("bucket").alias("kind")),
        "kind", "active_center_count", required=[settings.foreign_label],
    )


def known_center_buckets(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """``center, bucket`` for every center (NULL bucket for domestic centers without kind)."""
    centers = tables.centers.select(F.col("id").alias("center_id"), "kind")
    buckets = with_bucket(centers.join(center_countries(tables), "center_id", "left"), settings).select(
        F.col("center_id").alias("center"), "bucket"
    )
    return broadcast_if_small(buckets, tables.row_count("centers"), settings.broadcast_rows)


def restrict_to_days(log: DataFrame, days) -> tuple[DataFrame, DataFrame]:
    """``(log rows of the days, days as a log_date DataFrame)``; ``days`` is None (every filed
    day), a list of dates (a static filter that prunes ``log_date`` partitions) or a DataFrame."""
    if days is None:
        return log, log.select("log_date").distinct()
    if isinstance(days, DataFrame):
        return keep_matching(log, days, "log_date"), days.select("log_date").distinct()
    chosen = sorted(set(days))
    frame = log.sparkSession.createDataFrame([(d,) for d in chosen], "log_date date")
    return log.where(F.col("log_date").isin(chosen)), frame


def active_center_daily(tables, log: DataFrame, settings: ReportSettings = DEFAULTS, days=None) -> DataFrame:
    """``active_center`` for many days at once: per-day capped top centers, known centers
    only, counted per bucket, with the foreign label on every day.

    ``days`` chooses the days (see ``restrict_to_days``); by default every filed
    day. Per-day ranking runs on the (day, center) counts, never on raw rows;
    the cap is applied per day with a window that Spark limits before the shuffle.
    """
    log, days = restrict_to_days(log, days)
    counts = center_event_counts(log, settings)
    capped = top_k_per_group(counts, ["log_date"], settings.max_centers,
                             [F.desc("event_count"), F.asc("center")])
    bucketed = capped.join(known_center_buckets(tables, settings), "center", "inner")
    return counts_with_labels(
        bucketed.select("log_date", F.col("bucket").alias("kind")),
        "kind", "active_center_count", required=[settings.foreign_label],
        groups=["log_date"], group_values=days,
    )


def active_kind_ranking(tables, log: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Domestic center kinds of every filed day, most active centers first (``position`` from 1, ties
    by kind), without a cap."""
    active = content_events(log, settings).select("log_date", "center").distinct()
    domestic = active.join(known_center_buckets(tables, settings), "center").where(F.col("bucket") != settings.foreign_label)
    counts = count_by(domestic.withColumnRenamed("bucket", "kind"), ["log_date", "kind"], "active_center_count")
    order = Window.partitionBy("log_date").orderBy(F.desc("active_center_count"), F.asc("kind"))
    return counts.withColumn("position", F.row_number().over(order))


def monthly_active_centers(tables, log: DataFrame, as_of: dt.date, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Distinct known centers active on any day of the calendar month before ``as_of``'s month,
    per bucket, no cap; the foreign label always present."""
    start = previous_month_start(F.lit(as_of))
    end = month_start(F.lit(as_of))
    month = log.where((F.col("log_date") >= start) & (F.col("log_date") < end))
    centers = content_events(month, settings).select("center").distinct()
    bucketed = centers.join(known_center_buckets(tables, settings), "center", "inner")
    return counts_with_labels(bucketed.select(F.col("bucket").alias("kind")), "kind", "active_center_count",
                              required=[settings.foreign_label])


def menu_action_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct centers per (log_date, menu, action); NULL is a value of its own."""
    return log.groupBy("log_date", "menu", "action").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("center").alias("center_count"),
    )


def late_log_rows(log: DataFrame) -> DataFrame:
    """Per filed day: all rows, rows filed after their event's day, and the largest delay in days."""
    delay = F.datediff(F.col("log_date"), F.to_date(F.col("event_time")))
    return log.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(delay > 0, F.lit(1))).alias("late_rows"),
        F.coalesce(F.max(F.greatest(delay, F.lit(0))), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def duplicate_log_events(log: DataFrame) -> DataFrame:
    """Each distinct row occurring at least twice (NULL equal to NULL), with its number of copies."""
    return (
        log.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def approx_active_center_count(log: DataFrame, settings: ReportSettings = DEFAULTS,
                               sketch_bits: int = 14) -> DataFrame:
    """Per filed day, a HyperLogLog estimate of the distinct centers with qualifying events.

    Each task keeps a fixed-size sketch per day instead of the distinct
    centers, so memory and shuffle stay constant however many centers there
    are. 2^14 registers give a standard error under 1%.
    """
    qualifying_center = F.when(is_content_event(settings), F.col("center"))
    return log.groupBy("log_date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(qualifying_center, sketch_bits)), F.lit(0)).cast("bigint").alias("est_centers")
    )


def approx_top_active_centers(log: DataFrame, k: int = 100, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """The ``k`` busiest content-creating centers per filed day.

    Counts per (day, center) are exact (partial aggregation makes them cheap),
    so the count error is 0, inside any error bound; the per-day top ``k`` is
    a window limited before the shuffle.
    """
    counts = center_event_counts(log, settings)
    top = top_k_per_group(counts, ["log_date"], k, [F.desc("event_count"), F.asc("center")])
    return top.select("log_date", "center", F.col("event_count").alias("est_count"))


def _joined_visits(parts: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Parts of visits (``start_time``, ``end_time``, ``action_count``) of the same ``keys``, joined unless more than
    ``gap_minutes`` lie between them."""
    order = Window.partitionBy(*keys).orderBy("start_time")
    gap = F.col("start_time") > F.lag("end_time").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = parts.withColumn("__gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("__visit", F.sum("__gap").over(order))
    return numbered.groupBy(*keys, "__visit").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("action_count").alias("action_count")).drop("__visit")


def usage_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every user's visits: actions no more than ``gap_minutes`` apart, repeated log rows counted once.

    Actions are joined within each day first and the days' visits afterwards, so a very busy user's actions
    spread over as many tasks as days. Sorting a day's rows puts repeated ones side by side. The number of
    tasks follows that of the rows, so that a task's memory doesn't grow with the log.
    """
    tasks = 1 + log.count() // VISIT_ROWS_PER_TASK
    rows = log.where(F.col("user_id").isNotNull()).select(*LOG_COLUMNS, F.to_date("event_time").alias("day")).repartition(tasks, "user_id", "day")
    others = [c for c in LOG_COLUMNS if c not in ("user_id", "event_time")]
    order = Window.partitionBy("user_id", "day").orderBy("event_time", *others)
    row = F.struct("event_time", *others)
    repeated = row.eqNullSafe(F.lag(row).over(order))
    moments = rows.select("user_id", "day", F.col("event_time").alias("start_time"), F.col("event_time").alias("end_time"),
                          F.when(repeated, 0).otherwise(1).alias("action_count"))
    within = _joined_visits(moments, ["user_id", "day"], gap_minutes).drop("day").repartition(tasks, "user_id")
    return _joined_visits(within, ["user_id"], gap_minutes).select("user_id", "start_time", "end_time", "action_count")


def report_window(log: DataFrame) -> DataFrame:
    """Per filed day: the window start of a run on that day, and the dated names it uses."""
    days = log.select("log_date").distinct()
    return days.select(
        "log_date",
        previous_month_start(F.col("log_date")).alias("window_start"),
        dated_name("logstash", F.col("log_date")).alias("log_index"),
        F.date_format(F.col("log_date"), "yyyy.MM.dd").alias("suffix"),
    )
