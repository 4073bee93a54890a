"""Text keys used for lookups, name matching and mention detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines); Spark's trim keeps tabs."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def label_key(c) -> Column:
    """Lookup key of a team or venue label: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def clean_phrase(c) -> Column:
    """Lower-case, turn every run of characters other than a-z and 0-9 into one space, trim.

    Two texts mention the same phrase when their cleaned forms, padded with a
    space on both sides, contain one another.
    """
    return F.trim(F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", " "))


def padded(c) -> Column:
    return F.concat(F.lit(" "), _col(c), F.lit(" "))


def words_az(c) -> Column:
    """The runs of letters a-z in the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("([a-z]+)"), 1)


def last_word(c) -> Column:
    """The last white-space separated word of a trimmed text."""
    return F.element_at(F.split(F.trim(_col(c)), r"\s+"), -1)


def is_blank(c) -> Column:
    return _col(c).isNull() | (strip_ws(c) == "")


def roster_norm(c) -> Column:
    """Roster name key: delete everything but ASCII letters, digits and spaces, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z0-9 ]", ""))
