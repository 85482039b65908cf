"""Batch ingestion of raw activity-log files into a table partitioned by ``log_date``.

Rows are kept as filed: exact repeats stay, late rows stay under their filing
day. The write overwrites only the days present in the input (dynamic partition
overwrite), so re-ingesting a day replaces that day alone, and rerunning an
interrupted ingest rewrites the same days instead of appending twice. Rows are
gathered by day before the write, large days over several tasks, so the number
of files follows the size of the days and not that of the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinderlens.schemas import ACTIVITY_LOG


def ingest_activity_log(spark: SparkSession, raw_paths: str | list[str], table: str) -> DataFrame:
    paths = [raw_paths] if isinstance(raw_paths, str) else list(raw_paths)
    raw = spark.read.schema(ACTIVITY_LOG).parquet(*paths)
    (
        raw.hint("rebalance", "log_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date").parquet(table)
    )
    return log_table_summary(spark.read.schema(ACTIVITY_LOG).parquet(table))


def log_table_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("center").isNull(), F.lit(1))).alias("center_null_count"),
    )
