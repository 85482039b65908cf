"""The monthly service report: five reports published as dated snapshots.

For a run date ``as_of`` the job computes user_count, center_count,
active_center, active_user and device_ver, writes each as the snapshot
``<report>-YYYY.MM.DD`` (replacing any earlier one of that date) and returns
every published document flattened to one row per document field, read back
from the snapshots.

The written snapshots are the materialization: nothing is cached in executor
memory. The run day's active center details, which feed two reports, are
checkpointed to the shared folder so the day of the activity log is scanned
once and a lost executor does not send Spark back to it. In a backfill, the
reports that do not depend on the run date are computed for the first date
only; later dates copy them from that date's written snapshots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, PUBLISHED_REPORTS, ReportSettings
from kinderlens.functions.dates import date_suffix
from kinderlens.operators.reshape import flatten_fields
from kinderlens.plans import activity, affiliation, centers, users
from kinderlens.session import ensure_checkpoint_dir
from kinderlens.sinks.documents import number_center_count, number_device_ver, number_user_count
from kinderlens.sinks.snapshots import read_snapshot, write_snapshot

DATE_INDEPENDENT = ("user_count", "center_count", "device_ver")


def index_name(report: str, as_of: dt.date) -> str:
    return f"{report}-{date_suffix(as_of)}"


def wide_document(long: DataFrame, label: str, value: str) -> DataFrame:
    """One document (id 0) from the (label, count) rows of a finished report: ``fields`` maps every
    label to its count, whatever characters it holds."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(label), F.col(value).cast("bigint"))))
    return long.agg(F.map_from_entries(entries).alias("fields")).select(F.lit(0).cast("bigint").alias("doc_id"), "fields")


def date_independent_reports(tables, settings: ReportSettings = DEFAULTS) -> dict[str, DataFrame]:
    """The numbered reports that do not depend on the run date: all-time user and center counts
    and all devices."""
    unique = centers.unique_centers(tables)
    aff = affiliation.user_affiliation(tables, unique)
    counts = (
        centers.with_bucket(unique, settings).where(F.col("bucket").isNotNull())
        .groupBy(F.col("bucket").alias("kind")).agg(F.count(F.lit(1)).alias("center_count"))
    )
    return {
        "user_count": number_user_count(affiliation.user_count(tables, aff, settings), settings.foreign_label),
        "center_count": number_center_count(counts, settings.foreign_label),
        "device_ver": number_device_ver(users.device_counts(tables.push_devices, settings)),
    }


def monthly_documents(tables, as_of: dt.date, settings: ReportSettings = DEFAULTS,
                      shared: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The five numbered reports of ``as_of``, by report name."""
    ensure_checkpoint_dir(tables.spark)
    shared = shared if shared is not None else date_independent_reports(tables, settings)
    log = tables.activity_log
    details = activity.active_center_details(tables, log, as_of, settings).checkpoint(eager=True)
    active_centers = activity.active_center(tables, log, as_of, settings, details)
    active_users = users.active_user(tables, log, as_of, settings, details)
    return {
        **shared,
        "active_center": wide_document(active_centers, "kind", "active_center_count"),
        "active_user": wide_document(active_users, "type", "active_user_count"),
    }


def flattened_snapshots(spark: SparkSession, out_root: str, as_of: dt.date) -> DataFrame:
    """The published documents of ``as_of``, one row per (index, document, field), read back."""
    parts = []
    for report in PUBLISHED_REPORTS:
        name = index_name(report, as_of)
        docs = read_snapshot(spark, out_root, name)
        if "fields" in docs.columns:
            flat = docs.select("doc_id", F.explode("fields").alias("field", "value")).withColumn("value", F.col("value").cast("string"))
        else:
            flat = flatten_fields(docs, ["doc_id"], [c for c in docs.columns if c != "doc_id"])
        parts.append(flat.select(F.lit(name).alias("index_name"), "doc_id", "field", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_monthly_report(tables, as_of: dt.date, out_root: str, settings: ReportSettings = DEFAULTS,
                           shared: dict[str, DataFrame] | None = None, mirror=None) -> DataFrame:
    """Compute and publish the five snapshots of ``as_of``; return them flattened.

    ``mirror``, if given, is called as ``mirror(documents, index_name)`` after
    each snapshot is written, e.g. to ship the documents to a document store
    with that store's Spark connector.
    """
    docs = monthly_documents(tables, as_of, settings, shared)
    for report in PUBLISHED_REPORTS:
        name = index_name(report, as_of)
        write_snapshot(docs[report], out_root, name)
        if mirror is not None:
            mirror(read_snapshot(tables.spark, out_root, name), name)
    return flattened_snapshots(tables.spark, out_root, as_of)


def backfill_monthly_reports(tables, dates: Iterable[dt.date], out_root: str,
                             settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Publish the monthly report of every date (repeats once) and return all of them with
    their ``as_of``.

    The date-dependent reports are computed for all dates in one pass (active
    centers and active users per day, over the requested days of the log only)
    and checkpointed; each date is then published from those small results. The
    date-independent reports are computed once, for the first date, and copied
    from its written snapshots. Each date's snapshots are replaced as a whole,
    so rerunning after a stop redoes unfinished dates without duplicating any.
    """
    unique_dates = sorted(set(dates))
    spark = tables.spark
    if not unique_dates:
        schema = "as_of date, index_name string, doc_id bigint, field string, value string"
        return spark.createDataFrame([], schema)
    ensure_checkpoint_dir(spark)
    log = tables.activity_log
    centers_by_day = activity.active_center_daily(tables, log, settings, unique_dates).checkpoint(eager=True)
    users_by_day = users.active_user_daily(tables, log, settings, unique_dates).checkpoint(eager=True)
    shared = date_independent_reports(tables, settings)
    parts = []
    for day in unique_dates:
        on_day = F.col("log_date") == F.lit(day)
        docs = {
            **shared,
            "active_center": wide_document(centers_by_day.where(on_day), "kind", "active_center_count"),
            "active_user": wide_document(users_by_day.where(on_day), "type", "active_user_count"),
        }
        for report in PUBLISHED_REPORTS:
            write_snapshot(docs[report], out_root, index_name(report, day))
        if day == unique_dates[0]:
            shared = {r: read_snapshot(spark, out_root, index_name(r, day)) for r in DATE_INDEPENDENT}
        parts.append(flattened_snapshots(spark, out_root, day).select(
            F.lit(day).alias("as_of"), "index_name", "doc_id", "field", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
