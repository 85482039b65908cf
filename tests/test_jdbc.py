"""The JDBC reader splits a table into id ranges and restores the declared schema.

Uses an in-memory embedded Derby database inside the Spark JVM (no server)."""

from kinderlens.schemas import SERVICE_SCHEMAS
from kinderlens.sources.jdbc import read_jdbc_table
from tests.compare import normalized
from tests.conftest import data_dir


def test_jdbc_round_trip(spark):
    url = "jdbc:derby:memory:kinderlens_test;create=true"
    src = spark.read.schema(SERVICE_SCHEMAS["employments"]).parquet(f"{data_dir()}/sf0.001/employments.parquet")
    src.write.mode("overwrite").option("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver").jdbc(url, "EMPLOYMENTS")
    back = read_jdbc_table(spark, url, "employments", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
                           source_table="EMPLOYMENTS", num_partitions=4)
    assert back.schema == SERVICE_SCHEMAS["employments"]
    assert back.rdd.getNumPartitions() == 4
    assert normalized(back.collect()) == normalized(src.collect())


def test_reports_from_database_tables_equal_reports_from_files(spark):
    from kinderlens.plans import affiliation, users
    from kinderlens.sources.jdbc import load_tables_jdbc
    from kinderlens.sources.tables import load_tables

    root = f"{data_dir()}/sf0.001"
    url = "jdbc:derby:memory:kinderlens_service;create=true"
    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    names = {}
    for name, schema in SERVICE_SCHEMAS.items():
        names[name] = f"SVC_{name.upper()}"
        spark.read.schema(schema).parquet(f"{root}/{name}.parquet").write.mode("overwrite") \
            .options(**driver).jdbc(url, names[name])
    from_db = load_tables_jdbc(spark, url, driver, names, num_partitions=3, log_root=root)
    from_files = load_tables(spark, root)
    day = from_files.activity_log.agg({"log_date": "max"}).first()[0]
    for build in (lambda t: affiliation.user_count(t), lambda t: users.active_user(t, t.activity_log, day)):
        assert normalized(build(from_db).collect()) == normalized(build(from_files).collect())
