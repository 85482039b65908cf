"""Spark session settings for the report jobs, and the shared work folder.

Adaptive execution re-plans joins from measured sizes (broadcasting a side
that turned out small, splitting skewed partitions) and coalesces the small
shuffle partitions that aggregated reports produce. Coalescing targets a
partition size rather than maximum parallelism, so a large shuffle partition
count can be set once for the biggest inputs. The window group-limit threshold
covers the default active-center cap, so per-day top-k windows are trimmed in
each task before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kinderlens", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class NoSharedFolder(RuntimeError):
    """Neither ``spark.checkpoint.dir`` nor a SparkContext checkpoint folder is set."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream progress and default outputs under
    it, never under a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder
