"""Reusable column expressions: parsing, calendars, numeric helpers."""

from meterflow.functions.calendar import (
    bin_label,
    dense_bins,
    local_time,
    season,
    week_ending_sunday,
)
from meterflow.functions.numeric import clip, ratio
from meterflow.functions.parse import parse_number, parse_utc_time, signal_stem, strip_blanks

__all__ = [
    "bin_label",
    "clip",
    "dense_bins",
    "local_time",
    "parse_number",
    "parse_utc_time",
    "ratio",
    "season",
    "signal_stem",
    "strip_blanks",
    "week_ending_sunday",
]
