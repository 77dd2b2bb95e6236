"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed e-mail: word characters, dots and hyphens around one '@' and a dotted
# domain. Java's \w is ASCII, so accented addresses do not match.
EMAIL_PATTERN = r"^[\w.\-]+@[\w.\-]+\.\w+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.trim(col_of(c))


def title_case(c) -> Column:
    """First letter of each space-separated word upper case, the rest lower case.

    Case mapping is Unicode aware; an apostrophe does not start a word (O'neiro).
    """
    return F.initcap(col_of(c))


def empty_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def one_line(c) -> Column:
    """Replace every line break with a space, then trim."""
    return F.trim(F.regexp_replace(col_of(c), r"\r\n|\r|\n", " "))


def word_count(c) -> Column:
    """Number of maximal runs of non-whitespace characters; 0 for empty text."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")


def keep_phone_chars(c) -> Column:
    """Keep only digits, '+', '-', '(', ')', space and 'x'."""
    return F.regexp_replace(col_of(c), r"[^0-9+\-() x]", "")


def matches_fully(c, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL for NULL input."""
    p = pattern
    if not p.startswith("^"):
        p = "^(?:" + p + ")$"
    return col_of(c).rlike(p)


def join_labels(pairs, sep: str = ", ") -> Column:
    """Join the labels whose condition is true, in the given order; NULL when none is."""
    parts = [F.when(cond, F.lit(label)) for cond, label in pairs]
    joined = F.concat_ws(sep, *parts)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)
