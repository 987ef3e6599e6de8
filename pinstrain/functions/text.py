"""Column expressions for names typed by hand: trimming, missing tokens, title case, aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinstrain.settings import DISTRICT_ALIASES, MISSING_TOKENS, STATE_ALIASES

# The characters Python's str.isspace() calls white space, trimmed from both ends of names.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Marks a word start for initcap, which only starts words after a space.
_WORD_MARK = "\u0001\u0002 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Most texts have none, which their first and last characters tell far
    sooner than a search for every kind of white space.
    """
    col = _col(c)
    bare = F.left(col, F.lit(1)).between("!", "~") & F.right(col, F.lit(1)).between("!", "~")
    return F.when(bare, col).otherwise(F.btrim(col, F.lit(WHITE_SPACE)))


def is_missing(c: Column | str) -> Column:
    """True for null and for texts that CSV exports write for a missing value."""
    col = _col(c)
    return col.isNull() | F.lower(strip_text(col)).isin(MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The value itself, or null where it is a missing token."""
    col = _col(c)
    return F.when(~is_missing(col), col)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Letters after any non-letter start a new word, so 'NORTH-WEST' gives
    'North-West' and inner spacing is kept.
    """
    # Put a marked space after every non-letter so initcap, which lower-cases
    # the rest, starts a word there; then drop the marks again. Lower case of
    # U+0130 is an i with a combining dot, which is put together again.
    # Most names hold only plain letters and spaces and need none of this.
    col = _col(c)
    marked = F.regexp_replace(col, r"([^\p{L}])", "$1" + _WORD_MARK)
    cased = F.replace(F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit("")), F.lit("I\u0307"), F.lit("\u0130"))
    return F.when(col.rlike("^[A-Za-z ]*$"), F.initcap(col)).otherwise(cased)


def normalize_name(c: Column | str) -> Column:
    """Trimmed, title-cased name; null for missing values."""
    col = _col(c)
    return F.when(~is_missing(col), title_case(strip_text(col)))


def apply_aliases(name: Column, aliases: dict[str, str | None]) -> Column:
    """Replace whole values found in `aliases`; a None target nulls the value.

    The aliases are one constant map: a CASE branch per alias would repeat the
    whole normalisation in every branch.
    """
    if not aliases:
        return name
    targets = F.create_map(*(F.lit(text).cast("string") for pair in aliases.items() for text in pair))
    return F.when(name.isin(list(aliases)), F.element_at(targets, name)).otherwise(name)


def canonical_state(c: Column | str, aliases: dict[str, str | None] = STATE_ALIASES) -> Column:
    """State name after trimming, title case and the state alias table."""
    return apply_aliases(normalize_name(c), aliases)


def alias_nulls(c: Column | str, aliases: dict[str, str | None] = STATE_ALIASES) -> Column:
    """True where the canonical name is null: a missing value or an alias to null.

    Equal to `apply_aliases(normalize_name(c), aliases).isNull()` without the
    title-casing work, since title case keeps the lower-case form.
    """
    junk = [source.lower() for source, target in aliases.items() if target is None]
    return is_missing(c) | F.lower(strip_text(c)).isin(junk)


def canonical_district(c: Column | str, aliases: dict[str, str | None] = DISTRICT_ALIASES) -> Column:
    """District name after trimming, title case and the district alias table."""
    return apply_aliases(normalize_name(c), aliases)
