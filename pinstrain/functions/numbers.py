"""Numbers held as text: counts and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinstrain.functions.text import _col, strip_text

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Text such as '5d', '1,000', 'inf' or 'NaN' does not fit.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def plain_number(c: Column | str) -> Column:
    """The number written in the text, or null unless it is a plain decimal number."""
    text = strip_text(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (null is false)."""
    return F.coalesce(strip_text(c).rlike(PLAIN_NUMBER), F.lit(False))


def coerce_count(c: Column | str) -> Column:
    """Count read as a number; junk, blanks and nulls count as 0."""
    return F.coalesce(plain_number(c), F.lit(0.0))


def coerce_coord(c: Column | str) -> Column:
    """Coordinate read as a number; junk becomes null. No range check."""
    return plain_number(_col(c))
