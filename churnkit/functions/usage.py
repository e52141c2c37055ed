"""Product-usage columns and the per-row measures built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.text import strip_ws

# The 11 tracked products, as the activity feed names their usage columns.
PRODUCTS = [
    "print",
    "pos",
    "boost",
    "d2c",
    "mercury",
    "threepl",
    "orderagg",
    "om",
    "basic_insights",
    "adv_insights",
    "menu_mgmt",
]
USAGE_COLUMNS = [f"{p}_usage" for p in PRODUCTS]

# Text that is a plain decimal number after trimming, such as "1", "-1.5" or " 2".
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def strict_int(c: str, kind: T.DataType | None = None) -> Column:
    """Usage as INT with NULL read as 0. Junk text is an error (strict cast).

    Fractions round to the nearest whole number, halves to the even one.
    """
    col = F.bround(c) if isinstance(kind, (T.FloatType, T.DoubleType, T.DecimalType)) else F.col(c)
    return F.coalesce(col.cast("int"), F.lit(0))


def lenient_long(c: Column | str) -> Column:
    """Lenient numeric coercion: a decimal number truncated toward zero, else 0.

    ``1.9`` gives 1 and ``-1.5`` gives -1; ``true``, ``x``, empty text and NULL give 0.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = strip_ws(col.cast("string"))
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    truncated = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    return F.coalesce(truncated.cast("long"), F.lit(0).cast("long"))


def whole_number(c: Column, kind: T.DataType) -> Column:
    """A cell of type ``kind`` as a whole number: fractions truncate toward zero, true is 1, NULL and junk are 0.

    Text follows :func:`lenient_long`.
    """
    if isinstance(kind, T.StringType):
        return lenient_long(c)
    number = c.cast("int") if isinstance(kind, T.BooleanType) else c
    return F.coalesce(number.try_cast("long"), F.lit(0).cast("long"))


def total_events(cols: list[str] | None = None) -> Column:
    """Sum of the usage columns of a row (BIGINT); 0 when there are none."""
    cols = USAGE_COLUMNS if cols is None else cols
    return reduce(lambda acc, c: acc + F.col(c).cast("long"), cols, F.lit(0).cast("long"))


def breadth(cols: list[str] | None = None) -> Column:
    """Number of usage columns above 0 in a row (INT); 0 when there are none."""
    cols = USAGE_COLUMNS if cols is None else cols
    return reduce(lambda acc, c: acc + (F.col(c) > 0).cast("int"), cols, F.lit(0))
