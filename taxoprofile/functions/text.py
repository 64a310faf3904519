"""Text helpers shared by the readers and the merge keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (Java regex with UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def strip_space(text: Column) -> Column:
    """Remove all leading and trailing Unicode white space; inner text is untouched."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def drop_trailing_cr(text: Column) -> Column:
    """Remove one trailing carriage return (files written with Windows line ends)."""
    return F.regexp_replace(text, "\r\\z", "")


def first_token(text: Column) -> Column:
    """Text up to the first space or tab."""
    return F.regexp_extract(text, r"^([^ \t]*)", 1)
