"""The daily activity log.

Each row is filed under a ``log_date`` (the daily log it was written to), which
can be later than its ``event_time``. Reports select days by ``log_date`` only;
when the log is stored partitioned by ``log_date`` that filter prunes whole
folders, otherwise it is pushed into the Parquet scan as a row-group filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_daily_log(log: DataFrame, day: dt.date) -> DataFrame:
    """All rows filed under ``day``, repeats kept, as stored."""
    return log.where(F.col("log_date") == F.lit(day))


def latest_log_day(log: DataFrame) -> dt.date | None:
    """The latest filed day; the default run date of the reports. One aggregate over the ``log_date``
    column, with one row per task before its shuffle."""
    return log.agg(F.max("log_date").alias("d")).first()["d"]
