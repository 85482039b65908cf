"""Date expressions.

The reporting window of a run starts at 00:00 on the first day of the calendar
month before the run date: 2024-03-31 gives 2024-02-01 and 2024-01-15 gives
2023-12-01. Snapshot and log names carry a date as ``YYYY.MM.DD``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(day: Column | dt.date | str) -> Column:
    if isinstance(day, Column):
        return day
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def month_start(day: Column | dt.date | str) -> Column:
    """First day of the calendar month of ``day`` (a date; timestamps are truncated)."""
    return F.trunc(F.to_date(_as_column(day)), "MM")


def previous_month_start(day: Column | dt.date | str) -> Column:
    """First day of the calendar month before ``day``, as a date."""
    return F.trunc(F.add_months(F.to_date(_as_column(day)), -1), "MM")


def window_start(day: Column | dt.date | str) -> Column:
    """The reporting window start as a timestamp without zone, to compare with log-in times."""
    return previous_month_start(day).cast("timestamp_ntz")


def dated_name(prefix: str, day: Column | dt.date | str) -> Column:
    """``<prefix>-YYYY.MM.DD``, zero-padded."""
    return F.concat(F.lit(prefix + "-"), F.date_format(_as_column(day), "yyyy.MM.dd"))


def date_suffix(day: dt.date) -> str:
    """The same suffix as a Python string, for naming folders on the Spark driver."""
    return day.strftime("%Y.%m.%d")
