"""Label expressions of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(kind: Column | str, country: Column | str, home: str = "KR", foreign: str = "not_kr") -> Column:
    """A center's report bucket: its kind when its country is ``home``, else ``foreign``.

    A missing country is foreign. A home center without a kind gets a NULL
    bucket, which the counts leave out. Kinds and codes compare exactly.
    """
    kind = F.col(kind) if isinstance(kind, str) else kind
    country = F.col(country) if isinstance(country, str) else country
    return F.when(country == F.lit(home), kind).otherwise(F.lit(foreign))


def platform_label(push_type: Column | str, ios_push_type: str = "apns") -> Column:
    """``ios`` for the iOS push type, ``android`` for anything else, NULL included."""
    push_type = F.col(push_type) if isinstance(push_type, str) else push_type
    return F.when(push_type == F.lit(ios_push_type), F.lit("ios")).otherwise(F.lit("android"))
