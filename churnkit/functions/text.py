"""String helpers for free text: stripping, weighting and word extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space by Unicode rules (tabs, line breaks, no-break spaces).
_OUTER_WS = r"(?U)^\s+|\s+$"
# A word is a maximal run of the letters a to z, after lower-casing.
_WORD = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space, Unicode white space included; NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def strip_or_empty(c: Column | str) -> Column:
    """Strip outer white space; NULL becomes empty text."""
    return F.coalesce(strip_ws(c), F.lit(""))


def blank_as(c: Column | str, fallback: str = "Unknown") -> Column:
    """Stripped text, with NULL, empty or blank replaced by ``fallback``."""
    stripped = strip_ws(c)
    return F.when(stripped.isNull() | (stripped == ""), F.lit(fallback)).otherwise(stripped)


def weighted_text(
    secondary: Column | str,
    primary: Column | str,
    notes: Column | str,
    weights: tuple[int, int, int] = (3, 2, 1),
) -> Column:
    """Secondary reason plus a space, repeated; primary plus a space, repeated; then the notes.

    Repetition is the weighting: a term in the secondary reason counts three
    times, one in the primary reason twice and one in the notes once.
    """
    w_sec, w_pri, w_notes = weights
    sec = F.concat(strip_or_empty(secondary), F.lit(" "))
    pri = F.concat(strip_or_empty(primary), F.lit(" "))
    parts = [F.repeat(sec, w_sec), F.repeat(pri, w_pri)]
    if w_notes == 1:
        parts.append(strip_or_empty(notes))
    else:
        parts.append(F.array_join(F.array_repeat(strip_or_empty(notes), w_notes), " "))
    return F.concat(*parts)


def words(c: Column | str) -> Column:
    """Lower-case the text by Unicode rules and return its a-z words in order, repeats kept."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(_WORD), 0)


def split_words(c: Column | str) -> Column:
    """Space-separated words of cleaned text; empty text gives an empty array."""
    text = F.coalesce(_col(c), F.lit(""))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))
