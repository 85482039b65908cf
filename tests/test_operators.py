"""Operators against brute force on generated rows, NULLs and ties included."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinderlens.operators import counts_with_labels, first_per_key, top_k, top_k_per_group

KEYS = st.one_of(st.none(), st.integers(0, 4))
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 3), st.integers(0, 10_000)), max_size=40, unique_by=lambda r: r[2])
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def frame(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v bigint, id bigint")


@SLOW
@given(rows=ROWS)
def test_first_per_key_keeps_the_first_row_of_each_key(spark, rows):
    got = order(tuple(r) for r in first_per_key(frame(spark, rows), ["k"], [F.desc("v"), F.asc("id")]).collect())
    best = {}
    for k, v, i in rows:
        if k not in best or (-v, i) < (-best[k][1], best[k][2]):
            best[k] = (k, v, i)
    assert got == order(best.values())


@SLOW
@given(rows=ROWS, k=st.integers(1, 5))
def test_top_k_per_group(spark, rows, k):
    got = order(tuple(r) for r in top_k_per_group(frame(spark, rows), ["k"], k, [F.desc("v"), F.asc("id")]).collect())
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    want = []
    for members in groups.values():
        want += sorted(members, key=lambda r: (-r[1], r[2]))[:k]
    assert got == order(want)


@SLOW
@given(rows=ROWS, k=st.integers(1, 5))
def test_top_k(spark, rows, k):
    got = [tuple(r) for r in top_k(frame(spark, rows), k, [F.desc("v"), F.asc("id")]).collect()]
    assert got == sorted(rows, key=lambda r: (-r[1], r[2]))[:k]


@SLOW
@given(rows=ROWS)
def test_counts_with_labels_adds_missing_required_labels(spark, rows):
    df = frame(spark, rows).select(F.col("k").cast("string").alias("label"), "id")
    got = {r.label: r.n for r in counts_with_labels(df, "label", "n", required=["0", "9"]).collect()}
    want = defaultdict(int)
    for k, _, _ in rows:
        if k is not None:
            want[str(k)] += 1
    want.setdefault("0", 0)
    want.setdefault("9", 0)
    assert got == dict(want)


def test_union_by_priority_prefers_earlier_sources(spark):
    from kinderlens.operators import count_by, union_by_priority

    first = spark.createDataFrame([(1, "a", 5), (2, "a", 1)], "k bigint, src string, w bigint")
    second = spark.createDataFrame([(1, "b", 0), (3, "b", 9), (3, "b", 2)], "k bigint, src string, w bigint")
    got = sorted(tuple(r) for r in union_by_priority([first, second], ["k"], [F.asc("w")]).collect())
    assert got == [(1, "a", 5), (2, "a", 1), (3, "b", 2)]
    counted = count_by(spark.createDataFrame([(1,), (None,), (1,)], "k bigint"), ["k"])
    assert [tuple(r) for r in counted.collect()] == [(1, 2)]


def test_value_counts_most_frequent_first(spark):
    from kinderlens.operators import value_counts

    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",), ("a",)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("a", 2), ("b", 2), ("c", 1)]


def test_to_wide_fills_absent_labels_and_flatten_round_trips(spark):
    from kinderlens.operators import flatten_fields, to_wide

    long = spark.createDataFrame([("nursery", 3), ("not_kr", 1)], "kind string, n bigint")
    wide = to_wide(long, "kind", "n", labels=["academy", "not_kr", "nursery"])
    assert wide.columns == ["academy", "not_kr", "nursery"]
    assert tuple(wide.first()) == (0, 1, 3)
    flat = flatten_fields(wide.withColumn("doc_id", F.lit(0)), ["doc_id"], wide.columns)
    assert sorted(tuple(r) for r in flat.collect()) == [(0, "academy", "0"), (0, "not_kr", "1"), (0, "nursery", "3")]


def test_salted_join_equals_plain_join_with_hot_keys(spark):
    from kinderlens.operators import salted_join

    # one hot key (7) holding most rows, a cold key, and a key missing on the small side
    big = spark.createDataFrame([(7, i) for i in range(300)] + [(1, 1000), (2, 1001)], "k bigint, v bigint")
    small = spark.createDataFrame([(7, "hot"), (1, "cold")], "k bigint, label string")
    got = sorted(tuple(r) for r in salted_join(big, small, "k", ["v"], buckets=4, hot_rows=50).collect())
    want = sorted(tuple(r) for r in big.join(small, "k").collect())
    assert got == want and len(got) == 301


def test_counts_with_labels_distinct_values_per_group(spark):
    df = spark.createDataFrame(
        [("d1", "a", 1), ("d1", "a", 1), ("d1", "a", 2), ("d1", None, 3), ("d2", "b", None)],
        "day string, label string, v bigint")
    days = spark.createDataFrame([("d1",), ("d2",), ("d3",)], "day string")
    got = sorted(tuple(r) for r in counts_with_labels(
        df, "label", "n", required=["z"], distinct_of="v", groups=["day"], group_values=days).collect())
    assert got == [("d1", "a", 2), ("d1", "z", 0), ("d2", "b", 0), ("d2", "z", 0), ("d3", "z", 0)]
