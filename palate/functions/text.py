"""Column expressions for parsing ratings and splitting and normalising text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  Anything else ("n/a", "5d", "1e1", "") is not a rating.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# White space as in Java regular expressions: space, tab, newline, vertical
# tab, form feed and carriage return.
SPACE_CLASS = r"\s"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_number(c: Column | str) -> Column:
    """Parse a trimmed decimal number as double; null when it is not one."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def is_positive_rating(stars: Column | str, above: float = 3.0) -> Column:
    """True when the rating parses and is strictly greater than ``above``."""
    return F.coalesce(parse_number(stars) > F.lit(above), F.lit(False))


def is_valid_rating(stars: Column | str, low: float = 1.0, high: float = 5.0) -> Column:
    v = parse_number(stars)
    return F.coalesce(v.between(low, high), F.lit(False))


def space_tokens(c: Column | str) -> Column:
    """Array of maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(r"\S+"), 0)


def normalize_word(c: Column | str) -> Column:
    """Keep only ASCII letters and lower-case them ('Café,' -> 'caf')."""
    return F.lower(F.regexp_replace(col_of(c), "[^A-Za-z]", ""))


def normalized_tokens(text: Column | str) -> Column:
    """White-space tokens of a text, normalised, with empty results dropped."""
    return F.filter(F.transform(space_tokens(text), normalize_word), lambda t: t != "")


def word_pieces(c: Column | str) -> Column:
    """Runs of ASCII letters, digits and underscore; the pieces of a split at
    every run of other characters, with empty pieces dropped."""
    return F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(r"[A-Za-z0-9_]+"), 0)


def strip_punctuation(c: Column | str) -> Column:
    """Remove every character that is not an ASCII letter, digit, underscore
    or white space."""
    return F.regexp_replace(col_of(c), r"[^A-Za-z0-9_\s]", "")


def split_terms(c: Column | str) -> Column:
    """Words of a cleaned text split at single spaces, empty pieces dropped."""
    return F.filter(F.split(F.coalesce(col_of(c), F.lit("")), " "), lambda t: t != "")
