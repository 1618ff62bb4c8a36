"""Column expressions shared by the jobs: event time, calendar parts, rounding, text widths."""

from starforge.functions.numbers import whole_seconds, ROUNDINGS
from starforge.functions.time import (
    epoch_ms_to_timestamp, utc_date, calendar_columns, week_start, weekday_sunday0,
)
from starforge.functions.text import utf8_bytes, over_width

__all__ = [
    "whole_seconds", "ROUNDINGS", "epoch_ms_to_timestamp", "utc_date", "calendar_columns",
    "week_start", "weekday_sunday0", "utf8_bytes", "over_width",
]
