"""Numbering report rows as documents and wrapping them as ``{_index, _id, _source}``.

Document ids are row positions in a fixed order, so a rerun numbers the same
rows the same way: user counts put home-market kinds first ordered by (type,
kind), then foreign rows by type; center counts put home kinds first ordered by
kind, then the foreign row; device counts go by raw push type, then version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.operators.numbering import number_rows


def number_user_count(df: DataFrame, foreign_label: str = "not_kr") -> DataFrame:
    foreign = F.col("kind") == F.lit(foreign_label)
    return number_rows(df, [foreign.asc(), F.asc("type"), F.asc("kind")]).select(
        "doc_id", "type", "kind", "user_count"
    )


def number_center_count(df: DataFrame, foreign_label: str = "not_kr") -> DataFrame:
    foreign = F.col("kind") == F.lit(foreign_label)
    return number_rows(df, [foreign.asc(), F.asc("kind")]).select("doc_id", "kind", "center_count")


def number_device_ver(device_counts: DataFrame) -> DataFrame:
    """``device_counts`` carries the raw ``push_type`` next to ``platform, version, count``."""
    return number_rows(device_counts, [F.asc("push_type"), F.asc("version")]).select(
        "doc_id", F.col("platform").alias("os"), "version", "count"
    )


def encode_documents(numbered: DataFrame, index_name: str, id_col: str = "doc_id") -> DataFrame:
    """One document per row: the index name, the row's id and its other columns as the source
    record (NULL fields kept)."""
    fields = [c for c in numbered.columns if c != id_col]
    return numbered.select(
        F.lit(index_name).alias("_index"),
        F.col(id_col).cast("bigint").alias("_id"),
        F.struct(*[F.col(f) for f in fields]).alias("_source"),
    )
