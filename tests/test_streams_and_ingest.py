"""Streams and ingestion survive restarts: no file is lost or counted twice."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from kinderlens.plans import ingest
from kinderlens.schemas import ACTIVITY_LOG
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/odd"


def split_log(spark, root, folder, days, chunk):
    """Let the rows filed under ``days`` arrive in ``folder`` as three new raw files."""
    staging = f"{folder}-{chunk}-staging"
    log = spark.read.schema(ACTIVITY_LOG).parquet(f"{root}/activity_log.parquet")
    log.where(F.col("log_date").isin(days)).repartition(3).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(sorted(glob.glob(f"{staging}/part-*.parquet"))):
        shutil.copy(path, f"{folder}/{chunk}-{i}.parquet")


def all_days(spark, root):
    return sorted(r[0] for r in spark.read.parquet(f"{root}/activity_log.parquet").select("log_date").distinct().collect())


def test_reingesting_a_day_replaces_only_that_day(spark, root, scratch):
    table = f"{scratch}/log"
    summary = ingest.ingest_activity_log(spark, f"{root}/activity_log.parquet", table)
    before = {r.log_date: r.row_count for r in summary.collect()}
    day = sorted(before)[3]
    one_day = f"{scratch}/one_day"
    (spark.read.parquet(f"{root}/activity_log.parquet").where(F.col("log_date") == day).limit(5)
     .write.parquet(one_day))
    after = {r.log_date: r.row_count for r in ingest.ingest_activity_log(spark, one_day, table).collect()}
    assert after[day] == 5
    assert {d: n for d, n in after.items() if d != day} == {d: n for d, n in before.items() if d != day}
    # running the same ingest again does not double anything
    again = {r.log_date: r.row_count for r in ingest.ingest_activity_log(spark, one_day, table).collect()}
    assert again == after
