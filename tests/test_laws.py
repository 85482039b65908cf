"""Relations that must hold between reports, on the scale-0.01 export and the odd one."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinderlens.plans import activity, affiliation, centers, leavers, users
from kinderlens.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark):
    return load_tables(spark, f"{data_dir()}/{request.param}")


def as_dict(df, *key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_monthly_splits_sum_to_totals(t):
    by_month = defaultdict(int)
    for r in affiliation.user_count_by_join_month(t).collect():
        by_month[(r.type, r.kind)] += r.user_count
    assert dict(by_month) == as_dict(affiliation.user_count(t), "type", "kind", value="user_count")
    by_created = defaultdict(int)
    for r in centers.center_count_by_created_month(t).collect():
        by_created[(r.kind,)] += r.center_count
    assert dict(by_created) == as_dict(centers.center_count(t), "kind", value="center_count")


def test_active_centers_never_exceed_centers(t):
    day = t.activity_log.agg(F.max("log_date")).first()[0]
    totals = as_dict(centers.center_count(t), "kind", value="center_count")
    for (kind,), n in as_dict(activity.active_center(t, t.activity_log, day), "kind", value="active_center_count").items():
        assert n <= totals.get((kind,), 0)


def test_active_users_never_exceed_recent_logins(t):
    day = t.activity_log.agg(F.max("log_date")).first()[0]
    total = sum(as_dict(users.active_user(t, t.activity_log, day), "type", value="active_user_count").values())
    assert 0 < total <= users.recent_users(t, day).count()


def test_leaving_parents_never_exceed_leaving_children(t):
    day = t.activity_log.agg(F.max("log_date")).first()[0]
    assert leavers.left_parent(t, day).count() <= leavers.left_child(t, day).count()


def test_event_counts_of_a_day_begin_with_its_active_centers(t):
    day = t.activity_log.agg(F.max("log_date")).first()[0]
    counts = activity.center_event_counts(t.activity_log).where(F.col("log_date") == day)
    ordered = [(r.center, r.event_count) for r in counts.orderBy(F.desc("event_count"), F.asc("center")).collect()]
    ids = [(r.center_id, r.event_count) for r in activity.active_center_ids(t.activity_log, day)
           .orderBy(F.desc("event_count"), F.asc("center_id")).collect()]
    assert ordered[: len(ids)] == ids


def test_device_counts_cover_every_complete_device(t):
    total = sum(r["count"] for r in users.device_ver(t).collect())
    assert total == t.push_devices.where(F.col("push_type").isNotNull() & F.col("os").isNotNull()).count()
