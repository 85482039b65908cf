import pytest

from kinderlens.plans import quality
from kinderlens.schemas import SERVICE_SCHEMAS
from kinderlens.sinks.snapshots import current_version
from kinderlens.sources.tables import SchemaMismatch
from tests.conftest import data_dir


def copy_tables(spark, src, dst, overrides=None):
    for name, schema in SERVICE_SCHEMAS.items():
        df = (overrides or {}).get(name) or spark.read.schema(schema).parquet(f"{src}/{name}.parquet")
        df.write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def test_rejects_null_and_repeated_ids(spark, scratch):
    src = f"{data_dir()}/sf0.001"
    teachers = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (None, 13), (3, 14)], SERVICE_SCHEMAS["teachers"])
    addresses = spark.createDataFrame([(1, 1, "S", "C"), (1, 1, "S", "C"), (None, 2, "S", "C")],
                                      SERVICE_SCHEMAS["center_addresses"])
    copy_tables(spark, src, f"{scratch}/in", {"teachers": teachers, "center_addresses": addresses})
    out = {r.table_name: r for r in quality.load_service_tables(spark, f"{scratch}/in", f"{scratch}/stage").collect()}
    assert (out["teachers"].row_count, out["teachers"].rejected_count, out["teachers"].staged_count) == (5, 3, 2)
    assert (out["center_addresses"].row_count, out["center_addresses"].rejected_count) == (3, 1)
    reasons = sorted(r.reason for r in spark.read.parquet(f"{current_version(spark, f'{scratch}/stage')}/quarantine").collect())
    assert reasons == ["null center_id", "null id", "repeated id", "repeated id"]
    # a rerun replaces the previous staging
    copy_tables(spark, src, f"{scratch}/in")
    out = {r.table_name: r for r in quality.load_service_tables(spark, f"{scratch}/in", f"{scratch}/stage").collect()}
    assert out["teachers"].rejected_count == 0


def test_wrong_column_type_fails_the_load(spark, scratch):
    src = f"{data_dir()}/sf0.001"
    bad = spark.createDataFrame([("1", 10)], "id string, user_id bigint")
    copy_tables(spark, src, f"{scratch}/in", {"teachers": bad})
    with pytest.raises(SchemaMismatch):
        quality.load_service_tables(spark, f"{scratch}/in", f"{scratch}/stage")
