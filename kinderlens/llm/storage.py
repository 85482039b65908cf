"""Intermediate tables in the cluster's shared work folder.

Writing a step's result and reading it back cuts its lineage: an executor lost
later costs a re-read, not a recomputation, and no step runs twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kinderlens.session import shared_folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and kept as Parquet in the shared folder."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
