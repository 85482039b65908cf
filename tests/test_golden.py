"""The hand-worked case: every report result was derived by hand from tests/golden.py."""

import pytest

from kinderlens.config import DEFAULTS
from kinderlens.plans import activity, affiliation, centers, history, leavers, users
from tests.golden import AS_OF, golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_user_count(t):
    # user 1: admin beats teacher; user 3: newest employment wins; user 6: NULL kind dropped;
    # user 7: no center is not_kr; user 8: no country is dropped; user 9: second admin of center 1.
    assert rows(affiliation.user_count(t), "type", "kind", "user_count") == sorted([
        ("admin", "kindergarten", 1), ("admin", "nursery", 2), ("parent", "nursery", 1),
        ("teacher", "kindergarten", 1), ("parent", "not_kr", 1), ("teacher", "not_kr", 1),
    ])


def test_user_affiliation(t):
    got = rows(affiliation.user_affiliation(t), "user_id", "center_id")
    assert got == [(1, 1), (2, 2), (3, 2), (4, 3), (5, 1), (6, 5), (8, 1), (9, 1)]


def test_center_count(t):
    # center 1 has two admins, counted once; center 4 has no address; center 5 has no kind.
    assert rows(centers.center_count(t), "kind", "center_count") == [
        ("kindergarten", 1), ("not_kr", 2), ("nursery", 1)]


def test_active_center_ids(t):
    # wrong day, menu or action, and a NULL center, are excluded; unknown center 99 is kept here.
    assert rows(activity.active_center_ids(t.activity_log, AS_OF), "center_id", "event_count") == [
        (1, 2), (3, 1), (99, 1)]


def test_active_center_cap_breaks_ties_by_lower_id(t):
    capped = activity.active_center_ids(t.activity_log, AS_OF, DEFAULTS.with_cap(2))
    assert rows(capped, "center_id") == [(1,), (3,)]


def test_active_center(t):
    assert rows(activity.active_center(t, t.activity_log, AS_OF), "kind", "active_center_count") == [
        ("not_kr", 1), ("nursery", 1)]


def test_active_center_keeps_not_kr_when_idle(t, spark):
    idle = activity.active_center(t, t.activity_log, AS_OF.replace(day=1))
    assert rows(idle, "kind", "active_center_count") == [("not_kr", 0)]


def test_active_user(t):
    # user 1 qualifies twice, counts once; user 2's center is idle; user 3 is on the window
    # boundary, user 4 one second short; user 6's child was never approved.
    assert rows(users.active_user(t, t.activity_log, AS_OF), "type", "active_user_count") == [
        ("admin", 1), ("parent", 1), ("teacher", 1)]


def test_device_ver(t):
    assert rows(users.device_ver(t), "os", "version", "count") == [
        ("android", "13", 1), ("android", "13", 1), ("ios", "17", 2)]


def test_leavers(t):
    assert rows(leavers.left_teacher(t, AS_OF), "id", "user_id") == [(11, 3)]
    assert rows(leavers.left_child(t, AS_OF), "id", "child_id") == [(20, 51)]
    assert rows(leavers.left_parent(t, AS_OF), "user_id", "child_id") == [(5, 51)]
    assert rows(leavers.monthly_leavers(t, AS_OF), "leaver_kind", "leaver_count") == [
        ("child", 1), ("parent", 1), ("teacher", 1)]


def test_new_user_counts(t):
    assert rows(users.new_user_counts(t, AS_OF), "user_type", "new_user_count") == [
        ("parent", 1), ("teacher", 1)]


def test_active_user_daily_equals_one_run_per_day_across_months(spark):
    import datetime as dt

    from kinderlens.schemas import ACTIVITY_LOG
    from kinderlens.sources.tables import ServiceTables
    from tests.golden import golden_frames

    frames = golden_frames(spark)
    # made-up log days in later months, so runs on different days have different windows
    extra = spark.createDataFrame(
        [(dt.date(2024, 2, 10), dt.datetime(2024, 2, 10, 8), 1, None, "report", "create", None),
         (dt.date(2024, 3, 31), dt.datetime(2024, 3, 31, 8), 2, None, "album", "create", None),
         (dt.date(2023, 12, 31), dt.datetime(2023, 12, 31, 8), 3, None, "notice", "create", None)],
        ACTIVITY_LOG)
    frames["activity_log"] = frames["activity_log"].unionByName(extra)
    t = ServiceTables(spark, None, frames)
    daily = rows(users.active_user_daily(t, t.activity_log), "log_date", "type", "active_user_count")
    days = sorted({r[0] for r in t.activity_log.select("log_date").distinct().collect()})
    expected = []
    for day in days:
        expected += [(day, ty, n) for ty, n in rows(users.active_user(t, t.activity_log, day), "type", "active_user_count")]
    assert daily == sorted(expected)
    assert len({d for d, _, _ in daily}) >= 3


def test_monthly_membership_history(t):
    # in the last month nobody joined and child 51 left; teacher 3 moved to center 2 the month before
    got = rows(history.monthly_membership_history(t).where("month = '2024-01-01'"), "role", "kind", *history.COUNTS)
    assert got == [("child", "kindergarten", 0, 0, 1, 1), ("child", "nursery", 0, 1, 1, 1),
                   ("teacher", "kindergarten", 0, 0, 2, 2)]
