"""Bulk-format newline-delimited JSON export.

Each document becomes an action line ``{"index":{"_index":...,"_id":N}}``
followed by its source line with the fields in column order; strings are JSON
escaped with non-ASCII characters written as is, NULL as ``null``. The two
lines of a document are written as one text record, so they stay adjacent in
whatever file the record lands in, without ordering the whole export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON = {"ignoreNullFields": "false"}


def _pairs(numbered: DataFrame, index_name: str, id_col: str) -> DataFrame:
    fields = [c for c in numbered.columns if c != id_col]
    action = F.to_json(
        F.struct(F.struct(F.lit(index_name).alias("_index"), F.col(id_col).cast("bigint").alias("_id")).alias("index")),
        _JSON,
    )
    source = F.to_json(F.struct(*[F.col(f) for f in fields]), _JSON)
    return numbered.select(F.col(id_col).cast("bigint").alias("doc_id"), action.alias("action"), source.alias("source"))


def bulk_lines(numbered: DataFrame, index_name: str, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, line_no, line``: line 0 is the action, line 1 the source record."""
    pairs = _pairs(numbered, index_name, id_col)
    return pairs.select(
        "doc_id", F.posexplode(F.array("action", "source")).alias("line_no", "line")
    ).select("doc_id", F.col("line_no").cast(T.IntegerType()), "line")


def write_bulk_ndjson(numbered: DataFrame, index_name: str, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Write the bulk body of ``numbered`` as text files into ``folder`` (replacing earlier ones)
    and return its lines."""
    pairs = _pairs(numbered, index_name, id_col)
    pairs.select(F.concat_ws("\n", "action", "source").alias("value")).write.mode("overwrite").text(folder)
    return bulk_lines(numbered, index_name, id_col)
