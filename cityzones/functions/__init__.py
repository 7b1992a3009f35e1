"""Column expressions shared by the operators; all are Spark built-ins."""

from cityzones.functions.calendar import (
    DEFAULT_TZ,
    is_domestic,
    is_work_time,
    local_epoch_seconds,
    local_time,
    row_activity,
    seconds_in_day,
    seconds_of_day,
    seconds_to_date,
    seconds_to_timestamp,
)
from cityzones.functions.text import cut_text, double_text
from cityzones.functions.zoning import ZONE_LABELS, classify_zone, round9

__all__ = [
    "DEFAULT_TZ",
    "ZONE_LABELS",
    "classify_zone",
    "cut_text",
    "double_text",
    "is_domestic",
    "is_work_time",
    "local_epoch_seconds",
    "local_time",
    "round9",
    "row_activity",
    "seconds_in_day",
    "seconds_of_day",
    "seconds_to_date",
    "seconds_to_timestamp",
]
