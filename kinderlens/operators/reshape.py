"""Reshaping reports between long, wide and per-field forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(long: DataFrame, label: str, value: str, labels: Sequence[str] | None = None,
            fill: int | None = 0) -> DataFrame:
    """One row with a column per label.

    Without ``labels`` the distinct labels are collected first (a report has a
    handful); with ``labels`` absent ones are filled with ``fill``.
    """
    wide = long.groupBy().pivot(label, list(labels) if labels is not None else None).agg(F.first(value))
    if labels is not None and fill is not None:
        wide = wide.fillna(fill, subset=list(labels))
    return wide


def flatten_fields(df: DataFrame, id_cols: Sequence[str], fields: Sequence[str],
                   field_name: str = "field", value_name: str = "value") -> DataFrame:
    """One row per (document, field) with the value as text; NULL values stay NULL."""
    if not fields:
        return df.select(*id_cols, F.lit(None).cast("string").alias(field_name),
                         F.lit(None).cast("string").alias(value_name)).where(F.lit(False))
    casted = df.select(*id_cols, *[F.col(f"`{f}`").cast("string").alias(f) for f in fields])
    return casted.unpivot(list(id_cols), list(fields), field_name, value_name)
