"""Plan shape: no Python in the plans, no cartesian products, filters and pruning reach the scan,
and results do not depend on how the inputs are partitioned."""

import datetime as dt

import pytest

from kinderlens import jobs
from kinderlens.plans import activity, affiliation, users
from kinderlens.sources.tables import ServiceTables, load_tables
from tests.compare import normalized
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def runnable_jobs():
    import inspect

    names = []
    for name, fn in vars(jobs).items():
        if not inspect.isfunction(fn) or fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", runnable_jobs())
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir()}/sf0.01"))
    assert not [f for f in FORBIDDEN if f in text], text


def test_run_day_filter_and_pruning_reach_the_log_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = jobs.active_center_ids(spark, f"{data_dir()}/sf0.01", as_of="2026-06-30")
    text = plan_text(df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in text.split("\n") if "FileScan" in line]
    assert len(scan) == 1
    assert "EqualTo(log_date,2026-06-30)" in scan[0] and "EqualTo(action,create)" in scan[0]
    assert "ReadSchema: struct<log_date:date,center:bigint,menu:string,action:string>" in scan[0]


def test_results_do_not_depend_on_partitioning(spark):
    root = f"{data_dir()}/odd"
    base = load_tables(spark, root)
    shuffled = ServiceTables(spark, None, {
        name: base.table(name).repartition(5) for name in (
            "countries", "centers", "center_addresses", "accounts", "center_admins", "teachers", "parents",
            "employments", "children", "enrollments", "push_devices", "activity_log")
    })
    day = jobs.run_date(base, None)
    for build in (lambda t: affiliation.user_count(t), lambda t: users.active_user(t, t.activity_log, day),
                  lambda t: affiliation.user_affiliation(t)):
        assert normalized(build(base).collect()) == normalized(build(shuffled).collect())


def test_affiliation_has_one_row_per_user(spark):
    aff = affiliation.user_affiliation(load_tables(spark, f"{data_dir()}/odd"))
    assert aff.count() == aff.select("user_id").distinct().count()


def test_user_count_law(spark):
    t = load_tables(spark, f"{data_dir()}/odd")
    counted = affiliation.user_count(t).groupBy().sum("user_count").first()[0]
    bucketed = affiliation.users_with_bucket(t)
    uncounted = bucketed.where("type IS NULL OR bucket IS NULL").count()
    assert counted + uncounted == bucketed.count()


def test_shuffle_fallbacks_match_broadcast_plans(spark):
    from kinderlens.config import ReportSettings
    from kinderlens.plans import activity, extracts

    t = load_tables(spark, f"{data_dir()}/odd")
    no_broadcast = ReportSettings(broadcast_rows=0)
    day = jobs.run_date(t, None)
    pairs = [
        (extracts.extract_centers(t), extracts.extract_centers(t, broadcast_rows=0)),
        (affiliation.user_count(t), affiliation.user_count(t, settings=no_broadcast)),
        (activity.active_center_daily(t, t.activity_log), activity.active_center_daily(t, t.activity_log, no_broadcast)),
        (users.active_user(t, t.activity_log, day), users.active_user(t, t.activity_log, day, no_broadcast)),
    ]
    for fast, fallback in pairs:
        assert normalized(fast.collect()) == normalized(fallback.collect())


def test_reports_over_the_ingested_log_prune_days(spark, scratch):
    from kinderlens.plans import activity, ingest

    root = f"{data_dir()}/sf0.01"
    table = f"{scratch}/log"
    ingest.ingest_activity_log(spark, f"{root}/activity_log.parquet", table)
    flat = load_tables(spark, root)
    partitioned = load_tables(spark, root, paths={"activity_log": table})
    day = jobs.run_date(flat, None)
    assert jobs.run_date(partitioned, None) == day
    ids = activity.active_center_ids(partitioned.activity_log, day)
    scan = [line for line in plan_text(ids).split("\n") if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(log_date" in scan and "= " + str(day) in scan
    for build in (lambda t: activity.active_center(t, t.activity_log, day),
                  lambda t: users.active_user(t, t.activity_log, day),
                  lambda t: activity.active_center_daily(t, t.activity_log)):
        assert normalized(build(flat).collect()) == normalized(build(partitioned).collect())


def test_visits_shuffle_the_log_once_and_count_repeated_rows_once(spark):
    at = [dt.datetime(2026, 1, 1, 23, 50), dt.datetime(2026, 1, 2, 0, 20), dt.datetime(2026, 1, 2, 0, 51), None]
    rows = [(dt.date(2026, 1, 1), t, None, user, "album", action, None) for t in at for user in (1, None) for action in ("create", "create", "view", None)]
    log = spark.createDataFrame(rows, "log_date date, event_time timestamp_ntz, center long, user_id long, menu string, action string, platform string")
    visits = activity.usage_sessions(log)
    assert plan_text(visits).count("Exchange ") == 2  # of actions by user and day, of visits by user
    assert sorted(tuple(r) for r in visits.collect()) == [(1, at[0], at[1], 9), (1, at[2], at[2], 3)]
