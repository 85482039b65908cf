"""Dated snapshots of published reports.

A snapshot is the folder ``<root>/<index_name>`` (``index_name`` being
``<report>-YYYY.MM.DD``) holding one Parquet row per document: ``doc_id`` and
the document's fields. Every write makes a new version in a folder of its own and
then adds its name to the small table ``finished``; readers take the newest
finished version (``current_version`` gives its folder, a plain Parquet folder). A rerun that yields fewer documents, or none, thus leaves no
stale ones, and a write that fails or stops leaves the earlier version in force. A document without an id fails the write task, and with
it the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


_FINISHED = "id bigint, folder string"


def snapshot_path(root: str, index_name: str) -> str:
    return f"{root.rstrip('/')}/{index_name}"


def _checked(docs: DataFrame, id_col: str) -> DataFrame:
    bad = F.col(id_col).isNull()
    return docs.withColumn(
        id_col, F.when(bad, F.raise_error(F.lit("document without id"))).otherwise(F.col(id_col))
    )


def start_version(spark: SparkSession, path: str) -> tuple[int, str]:
    """The number of the next version under ``path`` and a new folder for it, for one table or several."""
    number = (_newest(spark, path) or (0, ""))[0] + 1
    return number, f"{path}/version-{number}-{uuid.uuid4().hex[:8]}"


def finish_version(spark: SparkSession, path: str, number: int, folder: str) -> None:
    """Put a complete version in force with one small file; until then readers get the earlier one."""
    entry = spark.range(number, number + 1, 1, 1).withColumn("folder", F.lit(folder.rsplit("/", 1)[1]))
    entry.write.mode("append").parquet(f"{path}/finished")


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest finished version under ``path``."""
    newest = _newest(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no finished version in {path}")
    return f"{path}/{newest[1]}"


def write_snapshot(docs: DataFrame, root: str, index_name: str, id_col: str = "doc_id",
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Replace the snapshot ``index_name`` with ``docs``; returns its location.

    ``fmt`` and ``options`` pass through to ``DataFrameWriter``, so a deployed
    document-store connector can receive the same documents; the default is a
    Parquet folder under ``root``.
    """
    path, spark = snapshot_path(root, index_name), docs.sparkSession
    if fmt == "parquet":
        number, folder = start_version(spark, path)
        _checked(docs, id_col).write.options(**(options or {})).parquet(folder)
        finish_version(spark, path, number, folder)
        return folder
    _checked(docs, id_col).write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
    return path


def _newest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder name of the newest finished version; None if there is none."""
    try:
        finished = spark.read.schema(_FINISHED).parquet(f"{path}/finished")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    folder = F.coalesce("folder", F.concat(F.lit("version-"), "id")).alias("folder")  # as named by earlier releases
    newest = finished.agg(F.max(F.struct("id", folder)).alias("newest")).first()["newest"]
    return None if newest is None else (newest["id"], newest["folder"])


def read_snapshot(spark: SparkSession, root: str, index_name: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, snapshot_path(root, index_name)))


def snapshot_or_none(spark: SparkSession, root: str, index_name: str) -> DataFrame | None:
    try:
        return read_snapshot(spark, root, index_name)
    except FileNotFoundError:
        return None


def merge_documents(new_docs: DataFrame, prior: DataFrame | None, id_col: str = "doc_id") -> DataFrame:
    """Documents of both sets by id: an id in ``new_docs`` takes the new fields, an id only in
    ``prior`` keeps its prior fields and is marked ``stale``."""
    fields = [c for c in new_docs.columns if c != id_col]
    if prior is None:
        return new_docs.select(id_col, *fields, F.lit(False).alias("stale"))
    n = new_docs.select(F.col(id_col).alias("__id"), *[F.col(f).alias(f"__n_{f}") for f in fields],
                        F.lit(True).alias("__new"))
    p = prior.select(F.col(id_col).alias("__id"), *[F.col(f).alias(f"__p_{f}") for f in fields])
    merged = n.join(p, "__id", "full_outer")
    is_new = F.col("__new").isNotNull()
    return merged.select(
        F.col("__id").alias(id_col),
        *[F.when(is_new, F.col(f"__n_{f}")).otherwise(F.col(f"__p_{f}")).alias(f) for f in fields],
        (~is_new).alias("stale"),
    )


def upsert_snapshot(spark: SparkSession, new_docs: DataFrame, root: str, index_name: str,
                    id_col: str = "doc_id") -> DataFrame:
    """Merge ``new_docs`` into the stored snapshot by document id, as an index-by-id bulk write
    does, and store the merged snapshot in place of the old one.

    The merged rows are checkpointed to the shared folder first: the snapshot
    being replaced is also an input of the merge, and must be fully read
    before its folder is overwritten.
    """
    prior = snapshot_or_none(spark, root, index_name)
    if prior is not None:
        prior = prior.select(id_col, *[c for c in new_docs.columns if c != id_col])
    merged = merge_documents(new_docs, prior, id_col).checkpoint(eager=True)
    stored = merged.select(id_col, *[c for c in new_docs.columns if c != id_col])
    write_snapshot(stored, root, index_name, id_col)
    return merged
