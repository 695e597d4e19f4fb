"""Parsing of raw text fields into typed values.

Every parser returns NULL for text it cannot read instead of failing, and none
depends on the session time zone or ANSI setting, so the same input gives the
same table in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number with optional surrounding spaces and an optional sign.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"

# A wall-clock time: date, space or T, time, optional fraction, optional
# zone offset (which is ignored).
WALLCLOCK_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)

# A calendar date written year-month-day with dash separators, nothing else.
YMD_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Hours of day in each load band: weight 3 is the busy hours, weight 2 the
# shoulder hours and weight 1 the night.
BUSY_HOURS = (9, 10, 11, 12, 17, 18, 19, 20)
SHOULDER_HOURS = (6, 7, 8, 13, 14, 15, 16, 21)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(c: str | Column) -> Column:
    """Text to a 32-bit integer.

    Surrounding spaces and a leading sign are accepted; fractions, exponents,
    words, empty text and values outside the 32-bit range give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), F.trim(c).try_cast("int"))


def parse_wallclock(c: str | Column) -> Column:
    """Text to a zone-free timestamp (``timestamp_ntz``).

    Accepts ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` separator, an
    optional fraction (kept) and an optional zone offset (ignored: the value
    stays the wall-clock time written).  Impossible dates and other layouts
    give NULL.
    """
    c = _col(c)
    # Text of this length has neither fraction nor offset to take off: by far the most, and much faster.
    text = F.when(F.length(c) == len("YYYY-MM-DD HH:MM:SS"), F.translate(c, "T", " ")).otherwise(F.regexp_replace(c, WALLCLOCK_TEXT, "$1 $2"))
    return F.when(c.rlike(WALLCLOCK_TEXT), text.try_cast("timestamp_ntz"))


def parse_ymd_date(c: str | Column) -> Column:
    """Text written ``YYYY-MM-DD`` to a date; other layouts and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(YMD_TEXT), c.try_cast("date"))


def clean_code(c: str | Column) -> Column:
    """Removes leading and trailing spaces (tabs are kept) and upper-cases."""
    return F.upper(F.trim(_col(c)))


def row_hash(cols: list[str]) -> Column:
    """Lower-case hex SHA-256 of the values joined by ``||``, NULLs skipped.

    Because NULLs are skipped, rows that differ only in where a NULL sits hash
    alike; the hash fingerprints a line's content, it is not a row identity.
    """
    return F.sha2(F.concat_ws("||", *[F.col(c).cast("string") for c in cols]), 256)


def band_weight(hour: str | Column) -> Column:
    """Load-band weight of an hour of day: 3 busy, 2 shoulder, 1 night."""
    h = _col(hour)
    return (
        F.when(h.isin(*BUSY_HOURS), F.lit(3))
        .when(h.isin(*SHOULDER_HOURS), F.lit(2))
        .when(h.isNotNull(), F.lit(1))
    )
