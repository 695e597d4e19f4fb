"""Zone-free time arithmetic on ``timestamp_ntz`` values.

``date_trunc`` and ``date_format`` route ``timestamp_ntz`` through the session
zone; these helpers use only ``to_date``, ``hour`` and ``timestamp_add``,
which do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts: str | Column) -> Column:
    """Midnight at the start of the value's date."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """The value truncated to its clock hour."""
    ts = _col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))


def epoch_micros_ntz(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock value, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def unix_micros_delay(later_utc: str | Column, wallclock: str | Column) -> Column:
    """Microseconds from a wall-clock value (read as UTC) to a zoned timestamp."""
    return F.unix_micros(_col(later_utc)) - epoch_micros_ntz(wallclock)
