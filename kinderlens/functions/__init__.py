"""Column expressions used by the reports; all run inside the JVM."""

from kinderlens.functions.dates import dated_name, month_start, previous_month_start, window_start
from kinderlens.functions.labels import bucket, platform_label
from kinderlens.functions.money import net_of_vat

__all__ = [
    "bucket",
    "dated_name",
    "month_start",
    "net_of_vat",
    "platform_label",
    "previous_month_start",
    "window_start",
]
