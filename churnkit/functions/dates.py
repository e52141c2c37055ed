"""Date parsing for raw exports.

Raw exports carry dates as text in several shapes. One parser serves every
job so that the report path and the cohort path agree on which rows are dated.

Accepted, after trimming outer white space:

* ``yyyy-m-d``, optionally followed by a time of day, which is ignored
* ``yyyy/m/d``
* ``m/d/yyyy`` (month first)

Anything else, impossible calendar days included, is NULL. Everything here is
a built-in column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.functions.text import strip_ws

# Shapes of the accepted forms; each is rewritten to ``yyyy-m-d`` before the cast.
_CANONICAL = r"^\d{4}-\d{2}-\d{2}$"
_ISO_WITH_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"
_YMD_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
_MDY_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_NORMALIZED = r"^\d{4}-\d{1,2}-\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Parse raw date text into a DATE, or NULL when it is not a valid day.

    The common clean form ``yyyy-mm-dd`` takes a single anchored match and a
    cast; only the rest go through the rewriting chain.
    """
    raw = _col(c)
    text = strip_ws(raw)
    text = F.regexp_replace(text, _ISO_WITH_TIME, "$1-$2-$3")
    text = F.regexp_replace(text, _YMD_SLASH, "$1-$2-$3")
    text = F.regexp_replace(text, _MDY_SLASH, "$3-$1-$2")
    slow = F.when(text.rlike(_NORMALIZED), text.try_cast("date"))
    return F.when(raw.rlike(_CANONICAL), raw.try_cast("date")).otherwise(slow)


def month_start(c: Column | str) -> Column:
    """First day of the month of a DATE column, as a DATE."""
    return F.trunc(_col(c), "month")


def week_start(c: Column | str) -> Column:
    """The Monday on or before a DATE column."""
    return F.date_trunc("week", _col(c)).cast("date")


def utc_date(c: Column | str) -> Column:
    """Calendar day in UTC of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
