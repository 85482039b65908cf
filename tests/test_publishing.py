"""Snapshots replace, never merge; upserts keep stale documents; NDJSON keeps each document's two
lines together."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from kinderlens.plans import centers, monthly
from kinderlens.sinks import documents, ndjson, snapshots
from tests.golden import AS_OF, golden_tables


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, kind string, center_count bigint")


def test_snapshot_replaces_whole_folder(spark, scratch):
    snapshots.write_snapshot(docs(spark, [(0, "a", 1), (1, "b", 2), (2, "not_kr", 3)]), scratch, "center_count-2024.01.15")
    snapshots.write_snapshot(docs(spark, [(0, "x", 9)]), scratch, "center_count-2024.01.14")
    snapshots.write_snapshot(docs(spark, [(0, "c", 5)]), scratch, "center_count-2024.01.15")
    got = [tuple(r) for r in snapshots.read_snapshot(spark, scratch, "center_count-2024.01.15").collect()]
    assert got == [(0, "c", 5)]
    snapshots.write_snapshot(docs(spark, []), scratch, "center_count-2024.01.15")
    assert snapshots.read_snapshot(spark, scratch, "center_count-2024.01.15").count() == 0
    other = [tuple(r) for r in snapshots.read_snapshot(spark, scratch, "center_count-2024.01.14").collect()]
    assert other == [(0, "x", 9)]


def test_document_without_id_fails_the_write(spark, scratch):
    with pytest.raises(Exception):
        snapshots.write_snapshot(docs(spark, [(None, "a", 1)]), scratch, "center_count-2024.01.15")


def test_upsert_keeps_prior_documents_as_stale(spark, scratch):
    name = "center_count-2024.01.15"
    snapshots.write_snapshot(docs(spark, [(0, "a", 1), (1, "b", 2), (2, "c", 3)]), scratch, name)
    merged = snapshots.upsert_snapshot(spark, docs(spark, [(0, "z", 7)]), scratch, name)
    assert sorted(tuple(r) for r in merged.collect()) == [(0, "z", 7, False), (1, "b", 2, True), (2, "c", 3, True)]
    stored = sorted(tuple(r) for r in snapshots.read_snapshot(spark, scratch, name).collect())
    assert stored == [(0, "z", 7), (1, "b", 2), (2, "c", 3)]


def test_upsert_into_missing_snapshot(spark, scratch):
    merged = snapshots.upsert_snapshot(spark, docs(spark, [(0, "a", 1)]), scratch, "center_count-2024.01.16")
    assert [tuple(r) for r in merged.collect()] == [(0, "a", 1, False)]


def test_ndjson_lines(spark, scratch):
    # made-up kind with non-ASCII text and a quote, and a NULL kind
    numbered = docs(spark, [(0, "유치원 \"A\"", 3), (1, None, 4)])
    folder = f"{scratch}/bulk"
    lines = ndjson.write_bulk_ndjson(numbered, "center_count-2024.01.15", folder)
    got = sorted((r.doc_id, r.line_no, r.line) for r in lines.collect())
    assert got[0] == (0, 0, '{"index":{"_index":"center_count-2024.01.15","_id":0}}')
    assert got[1] == (0, 1, '{"kind":"유치원 \\"A\\"","center_count":3}')
    assert got[3] == (1, 1, '{"kind":null,"center_count":4}')
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/part-*")))
    file_lines = [line for line in text.split("\n") if line]
    assert len(file_lines) == 4
    for action, source in zip(file_lines[::2], file_lines[1::2]):
        assert "index" in json.loads(action) and "center_count" in json.loads(source)


def test_document_numbering(spark):
    t = golden_tables(spark)
    numbered = documents.number_center_count(centers.center_count(t))
    assert [tuple(r) for r in numbered.orderBy("doc_id").collect()] == [
        (0, "kindergarten", 1), (1, "nursery", 1), (2, "not_kr", 2)]
    encoded = documents.encode_documents(numbered, "center_count-2024.01.15").orderBy("_id").first()
    assert encoded["_index"] == "center_count-2024.01.15" and encoded["_source"]["kind"] == "kindergarten"


def test_monthly_report_publishes_five_snapshots_and_reruns_identically(spark, scratch):
    t = golden_tables(spark)
    first = sorted(tuple(r) for r in monthly.publish_monthly_report(t, AS_OF, scratch).collect())
    again = sorted(tuple(r) for r in monthly.publish_monthly_report(t, AS_OF, scratch).collect())
    assert first == again
    names = {r[0] for r in first}
    assert names == {f"{n}-2024.01.15" for n in ("user_count", "center_count", "active_center", "active_user", "device_ver")}
    active_center = {(f, v) for n, d, f, v in first if n == "active_center-2024.01.15"}
    assert active_center == {("nursery", "1"), ("not_kr", "1")}


def test_backfill_dates_once_each_and_idle_day_has_not_kr_zero(spark, scratch):
    t = golden_tables(spark)
    out = monthly.backfill_monthly_reports(t, [AS_OF, dt.date(2024, 1, 10), AS_OF], scratch)
    per_date = {(r.as_of, r.index_name) for r in out.collect()}
    assert len({d for d, _ in per_date}) == 2
    idle = out.where((F.col("as_of") == dt.date(2024, 1, 10)) & F.col("index_name").startswith("active_center"))
    assert [(r.field, r.value) for r in idle.collect()] == [("not_kr", "0")]


def test_employments_extract_written_highest_id_first(spark, scratch):
    import pyarrow.parquet as pq

    from kinderlens import jobs
    from tests.conftest import data_dir

    path = f"{scratch}/employments"
    jobs.write_employments_extract(spark, f"{data_dir()}/sf0.01", path)
    ids = []
    for part in sorted(glob.glob(f"{path}/part-*.parquet")):
        ids += pq.read_table(part, columns=["id"]).column("id").to_pylist()
    assert len(ids) > 100 and ids == sorted(ids, reverse=True)


def test_backfill_equals_one_report_per_date(spark, scratch):
    from kinderlens.schemas import ACTIVITY_LOG
    from kinderlens.sources.tables import ServiceTables
    from tests.golden import golden_frames

    frames = golden_frames(spark)
    # made-up log days in later months, so the run dates have different windows
    extra = spark.createDataFrame(
        [(dt.date(2024, 2, 10), dt.datetime(2024, 2, 10, 8), 1, None, "report", "create", None),
         (dt.date(2024, 3, 31), dt.datetime(2024, 3, 31, 8), 2, None, "album", "create", None)], ACTIVITY_LOG)
    frames["activity_log"] = frames["activity_log"].unionByName(extra)
    t = ServiceTables(spark, None, frames)
    dates = [AS_OF, dt.date(2024, 2, 10), dt.date(2024, 3, 31), dt.date(2024, 3, 1)]
    back = monthly.backfill_monthly_reports(t, dates + [AS_OF], f"{scratch}/backfill")
    got = sorted((r.as_of, r.index_name, r.doc_id, r.field, r.value) for r in back.collect())
    want = []
    for day in dates:
        one = monthly.publish_monthly_report(t, day, f"{scratch}/single")
        want += [(day, r.index_name, r.doc_id, r.field, r.value) for r in one.collect()]
    assert got == sorted(want)


def test_mirror_receives_every_published_document(spark, scratch):
    t = golden_tables(spark)
    shipped = {}

    def mirror(docs, name):
        shipped[name] = docs.count()

    monthly.publish_monthly_report(t, AS_OF, scratch, mirror=mirror)
    assert shipped == {"user_count-2024.01.15": 6, "center_count-2024.01.15": 3, "active_center-2024.01.15": 1,
                       "active_user-2024.01.15": 1, "device_ver-2024.01.15": 3}


def test_command_line_writes_a_report(spark, scratch):
    from kinderlens.__main__ import main
    from tests.conftest import data_dir

    main(["center_count", f"{data_dir()}/sf0.001", "--output", f"{scratch}/out"])
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got and all(isinstance(n, int) and n > 0 for _, n in got)


def test_ndjson_export_replaces_earlier_files(spark, scratch):
    folder = f"{scratch}/bulk"
    ndjson.write_bulk_ndjson(docs(spark, [(0, "a", 1), (1, "b", 2), (2, "c", 3)]), "center_count-2024.01.15", folder)
    ndjson.write_bulk_ndjson(docs(spark, [(0, "z", 9)]), "center_count-2024.01.15", folder)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/part-*")))
    assert [line for line in text.split("\n") if line] == [
        '{"index":{"_index":"center_count-2024.01.15","_id":0}}', '{"kind":"z","center_count":9}']


def test_a_failed_write_leaves_the_earlier_snapshot(spark, scratch):
    good = spark.createDataFrame([(1, "a")], "doc_id long, label string")
    snapshots.write_snapshot(good, scratch, "report-2026.06.30")
    with pytest.raises(Exception, match="document without id"):
        snapshots.write_snapshot(spark.createDataFrame([(None, "b")], good.schema), scratch, "report-2026.06.30")
    assert snapshots.read_snapshot(spark, scratch, "report-2026.06.30").collect() == good.collect()


def test_wide_documents_take_any_label(spark):
    rows = [("nursery", 1), ("Nursery", 2), ("a.b", 3), ("doc_id", 4), ("`", 5)]
    document = monthly.wide_document(spark.createDataFrame(rows, "kind string, n long"), "kind", "n").first()
    assert document.doc_id == 0 and document.fields == dict(rows)
