"""Runnable jobs: each reads the exported tables under ``root`` and returns one report.

Every job takes ``(spark, root)`` plus keyword parameters with the service's
defaults. The run date ``as_of`` defaults to the latest day filed in the
activity log under ``root``; the clock is never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.plans import activity, affiliation, centers, extracts, history, ingest, leavers, monthly, people, quality, shop, users
from kinderlens.session import ensure_checkpoint_dir, shared_folder
from kinderlens.sinks import documents, ndjson, snapshots
from kinderlens.sinks.extracts import write_ordered
from kinderlens.streaming import log_stream
from kinderlens.sources import activity_log as log_source
from kinderlens.sources.activity_log import latest_log_day
from kinderlens.sources.tables import ServiceTables, load_tables, table_path


def run_date(tables: ServiceTables, as_of: dt.date | str | None) -> dt.date:
    """``as_of`` as a date; by default the latest day filed in the activity log."""
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if as_of is not None:
        return as_of
    day = latest_log_day(tables.activity_log)
    if day is None:
        raise ValueError("the activity log is empty; pass as_of explicitly")
    return day


def _settings(max_centers: int | None | str = "default") -> ReportSettings:
    return DEFAULTS if max_centers == "default" else DEFAULTS.with_cap(max_centers)


# Extracts ---------------------------------------------------------------

def extract_centers(spark: SparkSession, root: str) -> DataFrame:
    """Each center with type, portal code, address country and admins (one row per combination)."""
    return extracts.extract_centers(load_tables(spark, root))


def extract_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with their own country code; users without a known country are left out."""
    return extracts.extract_users(load_tables(spark, root))


def extract_children(spark: SparkSession, root: str) -> DataFrame:
    """Children with their parent's user id; children of unknown parents are left out."""
    return extracts.extract_children(load_tables(spark, root))


def extract_employments(spark: SparkSession, root: str) -> DataFrame:
    """Employments with the teacher's user id; employments of unknown teachers are left out."""
    return extracts.extract_employments(load_tables(spark, root))


def write_employments_extract(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the employments extract highest id first; return it as written."""
    write_ordered(extracts.extract_employments(load_tables(spark, root)), path, [F.desc("id")])
    return spark.read.parquet(path)


def extract_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Every child-to-center enrollment as stored."""
    return extracts.extract_enrollments(load_tables(spark, root))


def extract_devices(spark: SparkSession, root: str) -> DataFrame:
    """Every registered push device as stored."""
    return extracts.extract_devices(load_tables(spark, root))


def extract_admins(spark: SparkSession, root: str) -> DataFrame:
    """Every admin-to-center link as stored."""
    return extracts.extract_admins(load_tables(spark, root))


def extract_center_details(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Details of the centers logged on the run day (the default id set)."""
    t = load_tables(spark, root)
    day = run_date(t, as_of)
    return extracts.extract_center_details(t, extracts.logged_center_ids(t.activity_log, day))


# Centers ----------------------------------------------------------------

def unique_centers(spark: SparkSession, root: str) -> DataFrame:
    """One row per center with type name, status and the chosen address's country."""
    return centers.unique_centers(load_tables(spark, root))


def center_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each center's report bucket: its kind if domestic, else not_kr."""
    return centers.center_bucket(load_tables(spark, root))


def center_count(spark: SparkSession, root: str) -> DataFrame:
    """Centers per bucket, whatever their status."""
    return centers.center_count(load_tables(spark, root))


def center_count_by_created_month(spark: SparkSession, root: str) -> DataFrame:
    """Centers per creation month and bucket."""
    return centers.center_count_by_created_month(load_tables(spark, root))


def center_membership_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per center: distinct admins, current teachers and current children."""
    return centers.center_membership_counts(load_tables(spark, root))


# Users and affiliation ----------------------------------------------------

def user_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """Each linked user's one center (admin beats teacher beats parent) with its details."""
    return affiliation.user_affiliation(load_tables(spark, root))


def user_count(spark: SparkSession, root: str) -> DataFrame:
    """Users with a known country per account type and affiliated-center bucket."""
    return affiliation.user_count(load_tables(spark, root))


def user_count_by_join_month(spark: SparkSession, root: str) -> DataFrame:
    """user_count split by sign-up month."""
    return affiliation.user_count_by_join_month(load_tables(spark, root))


def recent_users(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Users who logged in on or after the run's window start."""
    t = load_tables(spark, root)
    return users.recent_users(t, run_date(t, as_of))


def active_admins(spark: SparkSession, root: str, as_of=None, max_centers="default") -> DataFrame:
    """Recent users administering a center active on the run day."""
    t = load_tables(spark, root)
    return users.active_admins(t, t.activity_log, run_date(t, as_of), _settings(max_centers))


def active_teachers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent users holding an employment with an approval date."""
    t = load_tables(spark, root)
    return users.active_teachers(t, run_date(t, as_of))


def active_parents(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent users with a child whose enrollment has an approval date."""
    t = load_tables(spark, root)
    return users.active_parents(t, run_date(t, as_of))


def active_user(spark: SparkSession, root: str, as_of=None, max_centers="default") -> DataFrame:
    """Distinct active users per account type."""
    t = load_tables(spark, root)
    return users.active_user(t, t.activity_log, run_date(t, as_of), _settings(max_centers))


def active_user_daily(spark: SparkSession, root: str, max_centers: int | None = None) -> DataFrame:
    """Active users per filed day and account type, over all active centers unless ``max_centers`` caps them."""
    t = load_tables(spark, root)
    return users.active_user_daily(t, t.activity_log, _settings(max_centers))


def active_user_by_bucket(spark: SparkSession, root: str, as_of=None, max_centers="default") -> DataFrame:
    """Active users per account type and affiliated-center bucket."""
    t = load_tables(spark, root)
    return users.active_user_by_bucket(t, t.activity_log, run_date(t, as_of), _settings(max_centers))


def device_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Every device labelled ios or android from its push type."""
    return users.device_platforms(load_tables(spark, root))


def device_ver(spark: SparkSession, root: str) -> DataFrame:
    """Devices per push type and OS version, labelled ios/android after grouping."""
    return users.device_ver(load_tables(spark, root))


def device_ver_active_users(spark: SparkSession, root: str, as_of=None, max_centers="default") -> DataFrame:
    """device_ver restricted to the devices of active users."""
    t = load_tables(spark, root)
    return users.device_ver_active_users(t, t.activity_log, run_date(t, as_of), _settings(max_centers))


def new_user_cohort(spark: SparkSession, root: str, as_of=None, user_type: str = "teacher") -> DataFrame:
    """New domestic users of one type since the window start."""
    t = load_tables(spark, root)
    return users.new_user_cohort(t, run_date(t, as_of), user_type)


def new_user_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Sizes of the new teacher and parent cohorts, 0 included."""
    t = load_tables(spark, root)
    return users.new_user_counts(t, run_date(t, as_of))


def left_teacher(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """New domestic teachers with a left, unapproved employment (the newest one)."""
    t = load_tables(spark, root)
    return leavers.left_teacher(t, run_date(t, as_of))


def left_child(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Children of new domestic parents with a left, unapproved enrollment (the first one)."""
    t = load_tables(spark, root)
    return leavers.left_child(t, run_date(t, as_of))


def left_parent(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """New domestic parents with a departed child (their lowest-id departed child)."""
    t = load_tables(spark, root)
    return leavers.left_parent(t, run_date(t, as_of))


def monthly_leavers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Number of leaving teachers, children and parents."""
    t = load_tables(spark, root)
    return leavers.monthly_leavers(t, run_date(t, as_of))


def monthly_membership_history(spark: SparkSession, root: str) -> DataFrame:
    """Teachers and children per month, role and center kind: joined, left, open and distinct people."""
    return history.monthly_membership_history(load_tables(spark, root))


def signup_retention(spark: SparkSession, root: str) -> DataFrame:
    """New users per sign-up day and type, and how many were seen on each day since."""
    return history.signup_retention(load_tables(spark, root))


def child_moves(spark: SparkSession, root: str) -> DataFrame:
    """Children who left a center, per month, by the kind of center they moved on to."""
    return history.child_moves(load_tables(spark, root))


# People -----------------------------------------------------------------------

def distinct_people(spark: SparkSession, root: str) -> DataFrame:
    """Which accounts belong to the same person, by phone number."""
    return people.distinct_people(load_tables(spark, root))


def archive_dormant_accounts(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 30), idle_months: int = 6,
                             out_root: str | None = None) -> DataFrame:
    """Write accounts unused for ``idle_months`` and their records to an archive, and the rest as live tables."""
    out_root = out_root or f"{shared_folder(spark)}/kinderlens/archive/{_slug(root)}"
    return people.archive_dormant_accounts(load_tables(spark, root), as_of, idle_months, out_root)


# Print shop -----------------------------------------------------------------

def reconcile_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose booked totals don't agree with their items and refunds."""
    t = load_tables(spark, root)
    return shop.reconcile_shop_orders(t.table("order_table"), t.table("item"), t.table("refund"))


def photo_book_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each center bought photo books, and for how much."""
    t = load_tables(spark, root)
    return shop.photo_book_reach(affiliation.user_affiliation(t), t.table("item"))


def monthly_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders, items, revenue and refunds per order month and product, net of VAT."""
    t = load_tables(spark, root)
    return shop.monthly_sales_report(t.table("item"), t.table("order_table"), t.table("refund"))


def workspace_order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new workspaces were started, put in the cart, ordered and refunded."""
    t = load_tables(spark, root)
    return shop.workspace_order_funnel(t.table("workspace_info"), t.table("item"), t.table("refund"))


# Activity log -------------------------------------------------------------

def usage_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: logged actions with no longer pause than ``gap_minutes``."""
    return activity.usage_sessions(load_tables(spark, root).activity_log, gap_minutes)


def scan_daily_log(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The rows filed under ``day`` (default: the latest filed day)."""
    t = load_tables(spark, root)
    return log_source.scan_daily_log(t.activity_log, run_date(t, day))


def active_center_ids(spark: SparkSession, root: str, as_of=None, max_centers="default") -> DataFrame:
    """Centers with content-creating events on the run day, busiest first, capped."""
    t = load_tables(spark, root)
    return activity.active_center_ids(t.activity_log, run_date(t, as_of), _settings(max_centers))


def active_center_details(spark: SparkSession, root: str, as_of=None, max_centers="default") -> DataFrame:
    """Details and country of the run day's active centers that are known centers."""
    t = load_tables(spark, root)
    return activity.active_center_details(t, t.activity_log, run_date(t, as_of), _settings(max_centers))


def active_center(spark: SparkSession, root: str, as_of=None, max_centers="default") -> DataFrame:
    """Active centers per domestic kind, plus not_kr (always present)."""
    t = load_tables(spark, root)
    return activity.active_center(t, t.activity_log, run_date(t, as_of), _settings(max_centers))


def active_center_daily(spark: SparkSession, root: str, max_centers="default") -> DataFrame:
    """active_center for every filed day, not_kr on every day."""
    t = load_tables(spark, root)
    return activity.active_center_daily(t, t.activity_log, _settings(max_centers))


def active_kind_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Domestic center kinds of every filed day, ranked by their number of active centers."""
    t = load_tables(spark, root)
    return activity.active_kind_ranking(t, t.activity_log)


def center_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Content-creating events per filed day and center, uncapped."""
    return activity.center_event_counts(load_tables(spark, root).activity_log)


def menu_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct centers per filed day, menu and action."""
    return activity.menu_action_counts(load_tables(spark, root).activity_log)


def late_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per filed day: rows, rows filed after their event's day, largest delay."""
    return activity.late_log_rows(load_tables(spark, root).activity_log)


def duplicate_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Log rows occurring more than once, with their number of copies."""
    return activity.duplicate_log_events(load_tables(spark, root).activity_log)


def approx_active_center_count(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct active centers per filed day."""
    return activity.approx_active_center_count(load_tables(spark, root).activity_log)


def approx_top_active_centers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k busiest content-creating centers per filed day."""
    return activity.approx_top_active_centers(load_tables(spark, root).activity_log, k)


def report_window(spark: SparkSession, root: str) -> DataFrame:
    """Per filed day: the window start and dated names of a run on that day."""
    return activity.report_window(load_tables(spark, root).activity_log)


def monthly_active_centers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Centers active in the month before ``as_of``'s month. By default ``as_of`` is the first
    day of the month after the latest filed day, so the latest month in the log is covered."""
    t = load_tables(spark, root)
    if as_of is None:
        latest = run_date(t, None)
        as_of = (latest.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return activity.monthly_active_centers(t, t.activity_log, run_date(t, as_of))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """NULL and unmatched values of every foreign reference between the tables."""
    return quality.dangling_references(load_tables(spark, root))


def load_service_tables(spark: SparkSession, root: str, staging_root: str | None = None) -> DataFrame:
    """Stage the service tables under ``staging_root`` (default: the shared folder)."""
    staging_root = staging_root or f"{shared_folder(spark)}/kinderlens/staging/{_slug(root)}"
    return quality.load_service_tables(spark, root, staging_root)


def load_commerce_exports(spark: SparkSession, root: str, staging_root: str | None = None) -> DataFrame:
    """Stage the print shop's exports under ``staging_root`` (default: the shared folder)."""
    staging_root = staging_root or f"{shared_folder(spark)}/kinderlens/shop/{_slug(root)}"
    return quality.load_commerce_exports(spark, root, staging_root)


def _slug(path: str) -> str:
    """A folder name that tells output of different table roots apart."""
    return "".join(ch if ch.isalnum() else "_" for ch in path.strip("/")) or "root"


# Publishing -------------------------------------------------------------------

def _published_root(spark: SparkSession, root: str, out_root: str | None) -> str:
    return out_root or f"{shared_folder(spark)}/kinderlens/published/{_slug(root)}"


def encode_documents(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The user_count report as documents of the run date's index."""
    t = load_tables(spark, root)
    day = run_date(t, as_of)
    numbered = documents.number_user_count(affiliation.user_count(t))
    return documents.encode_documents(numbered, monthly.index_name("user_count", day))


def write_snapshot(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Publish center_count as the run date's snapshot and return the snapshot read back."""
    t = load_tables(spark, root)
    day = run_date(t, as_of)
    published = _published_root(spark, root, out_root)
    name = monthly.index_name("center_count", day)
    snapshots.write_snapshot(documents.number_center_count(centers.center_count(t)), published, name)
    return snapshots.read_snapshot(spark, published, name)


def export_snapshot_ndjson(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Write center_count as a bulk NDJSON body into the date's folder; return its lines."""
    t = load_tables(spark, root)
    day = run_date(t, as_of)
    name = monthly.index_name("center_count", day)
    folder = f"{_published_root(spark, root, out_root)}/bulk/{name}"
    return ndjson.write_bulk_ndjson(documents.number_center_count(centers.center_count(t)), name, folder)


def upsert_snapshot_documents(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Merge center_count into the stored snapshot of the run date by document id."""
    t = load_tables(spark, root)
    day = run_date(t, as_of)
    ensure_checkpoint_dir(spark)
    return snapshots.upsert_snapshot(
        spark, documents.number_center_count(centers.center_count(t)),
        _published_root(spark, root, out_root), monthly.index_name("center_count", day),
    )


def monthly_service_report(spark: SparkSession, root: str, as_of=None, max_centers="default",
                           out_root: str | None = None) -> DataFrame:
    """Publish the five monthly snapshots of the run date; return their documents, one row per field."""
    t = load_tables(spark, root)
    return monthly.publish_monthly_report(
        t, run_date(t, as_of), _published_root(spark, root, out_root), _settings(max_centers)
    )


def month_end_run_dates(tables: ServiceTables) -> list[dt.date]:
    """The last filed day of every calendar month in the log (one small row per month)."""
    rows = (
        tables.activity_log.groupBy(F.trunc("log_date", "MM")).agg(F.max("log_date").alias("d")).collect()
    )
    return sorted(r["d"] for r in rows)


def monthly_report_backfill(spark: SparkSession, root: str, dates=None, max_centers="default",
                            out_root: str | None = None) -> DataFrame:
    """Republish the monthly report for ``dates`` (default: every month end in the log)."""
    t = load_tables(spark, root)
    days = [run_date(t, d) for d in dates] if dates is not None else month_end_run_dates(t)
    return monthly.backfill_monthly_reports(t, days, _published_root(spark, root, out_root), _settings(max_centers))


# Ingestion and streams -----------------------------------------------------------

def _stream_folder(spark: SparkSession, root: str, name: str) -> str:
    return f"{shared_folder(spark)}/kinderlens/streams/{_slug(root)}/{name}"


LOG_FILES = "activity_log*.parquet"


def ingest_activity_log(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the raw log under ``root`` into a log_date-partitioned table (default: shared folder)."""
    table = table or f"{shared_folder(spark)}/kinderlens/log/{_slug(root)}"
    return ingest.ingest_activity_log(spark, table_path(root, "activity_log"), table)


def stream_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append newly arrived log files to a log_date-partitioned table; rows per day."""
    table = _stream_folder(spark, root, "log_table")
    return log_stream.stream_log_ingest(spark, root, table, glob=LOG_FILES)


def stream_center_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Maintain content-creating events per day and center from the log stream."""
    out = _stream_folder(spark, root, "events_by_day_and_center")
    return log_stream.stream_center_event_counts(spark, root, out, glob=LOG_FILES)


def stream_active_centers(spark: SparkSession, root: str) -> DataFrame:
    """Maintain distinct active centers per day and bucket from the log stream."""
    out = _stream_folder(spark, root, "active_centers_by_day")
    return log_stream.stream_active_centers(spark, load_tables(spark, root), root, out, glob=LOG_FILES)
