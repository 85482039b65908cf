"""Empty inputs give empty results or zero counts, never errors."""

import datetime as dt

import pytest

from kinderlens.plans import activity, extracts, leavers, users
from kinderlens.sources.activity_log import scan_daily_log
from tests.golden import golden_tables

QUIET_DAY = dt.date(2030, 5, 20)


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def test_day_without_rows(t):
    assert scan_daily_log(t.activity_log, QUIET_DAY).count() == 0
    assert activity.active_center_ids(t.activity_log, QUIET_DAY).count() == 0
    assert activity.active_center_details(t, t.activity_log, QUIET_DAY).count() == 0
    assert [tuple(r) for r in activity.active_center(t, t.activity_log, QUIET_DAY).collect()] == [("not_kr", 0)]


def test_empty_id_set_gives_no_details(t, spark):
    none = spark.createDataFrame([], "center_id bigint")
    assert extracts.extract_center_details(t, none).count() == 0


def test_no_newcomers_gives_zero_counts(t):
    assert leavers.left_teacher(t, QUIET_DAY).count() == 0
    assert sorted(tuple(r) for r in leavers.monthly_leavers(t, QUIET_DAY).collect()) == [
        ("child", 0), ("parent", 0), ("teacher", 0)]
    assert sorted(tuple(r) for r in users.new_user_counts(t, QUIET_DAY).collect()) == [("parent", 0), ("teacher", 0)]
    assert users.active_user(t, t.activity_log, QUIET_DAY).count() == 0


def test_uncapped_and_zero_cap(t):
    from kinderlens.config import DEFAULTS

    day = dt.date(2024, 1, 15)
    assert activity.active_center_ids(t.activity_log, day, DEFAULTS.with_cap(None)).count() == 3
    assert activity.active_center_ids(t.activity_log, day, DEFAULTS.with_cap(0)).count() == 0
    assert [tuple(r) for r in activity.active_center(t, t.activity_log, day, DEFAULTS.with_cap(0)).collect()] == [
        ("not_kr", 0)]
