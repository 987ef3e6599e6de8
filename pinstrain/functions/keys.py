"""Postal-code keys: cleaning feed pincodes and directory join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinstrain.functions.text import _col, strip_text

# Six consecutive digits with no digit directly before or after.
SIX_DIGIT_CODE = r"(?<![0-9])[0-9]{6}(?![0-9])"


def clean_pincode(c: Column | str) -> Column:
    """Digits of the text before its first '.'; null stays null.

    '215403.0', '215 403' and 'PIN-215403' give '215403'; 'No.215403' gives ''.
    """
    return F.regexp_replace(F.substring_index(_col(c), ".", 1), "[^0-9]", "")


def is_valid_pincode(cleaned: Column | str) -> Column:
    """True when a cleaned pincode has exactly six digits (null is false)."""
    return F.coalesce(_col(cleaned).rlike("^[0-9]{6}$"), F.lit(False))


def join_key(c: Column | str) -> Column:
    """Directory pincode as a join key: trimmed, cut before the first '.', null if empty."""
    key = strip_text(F.substring_index(strip_text(c), ".", 1))
    return F.when(key != "", key)


def holds_six_digit_code(c: Column | str) -> Column:
    """True when the text contains a six-digit code; null is false."""
    return F.coalesce(_col(c).rlike(SIX_DIGIT_CODE), F.lit(False))
