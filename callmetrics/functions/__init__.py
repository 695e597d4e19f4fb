"""Column expressions shared by the operators: parsing, hashing and rates."""

from callmetrics.functions.parsing import (
    band_weight,
    clean_code,
    parse_int32,
    parse_wallclock,
    parse_ymd_date,
    row_hash,
)
from callmetrics.functions.rates import pct_half_up, ratio
from callmetrics.functions.times import day_start, epoch_micros_ntz, hour_start, unix_micros_delay

__all__ = [
    "band_weight",
    "clean_code",
    "day_start",
    "epoch_micros_ntz",
    "hour_start",
    "parse_int32",
    "parse_wallclock",
    "parse_ymd_date",
    "pct_half_up",
    "ratio",
    "row_hash",
    "unix_micros_delay",
]
