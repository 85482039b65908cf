"""The approximate activity queries against exact brute-force counts."""

from collections import Counter, defaultdict

import pytest

from kinderlens import jobs
from tests.conftest import data_dir

CONTENT = ("report", "album", "notice")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = f"{data_dir()}/{request.param}"
    rows = spark.read.parquet(f"{root}/activity_log.parquet").select("log_date", "center", "menu", "action").collect()
    counts = defaultdict(Counter)
    days = set()
    for r in rows:
        days.add(r.log_date)
        if r.menu in CONTENT and r.action == "create" and r.center is not None:
            counts[r.log_date][r.center] += 1
    return root, days, counts


def test_distinct_center_estimates_within_five_percent(spark, case):
    root, days, counts = case
    est = {r.log_date: r.est_centers for r in jobs.approx_active_center_count(spark, root).collect()}
    assert set(est) == days
    for day in days:
        exact = len(counts[day])
        assert abs(est[day] - exact) <= 0.05 * exact, (day, est[day], exact)


@pytest.mark.parametrize("k", [1, 5, 100])
def test_top_centers_bounds(spark, case, k):
    root, days, counts = case
    got = defaultdict(dict)
    for r in jobs.approx_top_active_centers(spark, root, k=k).collect():
        got[r.log_date][r.center] = r.est_count
    for day, per_center in counts.items():
        n = sum(per_center.values())
        returned = got[day]
        assert len(returned) == min(k, len(per_center))
        for center, est in returned.items():
            assert per_center[center] <= est <= per_center[center] + 0.001 * n
        kth = sorted(per_center.values(), reverse=True)[min(k, len(per_center)) - 1]
        for center, true in per_center.items():
            if true > kth + 0.001 * n:
                assert center in returned
