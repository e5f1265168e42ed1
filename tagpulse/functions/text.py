"""Text predicates: whitespace as the JVM defines it, encoding gates, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not JVM whitespace.  JVM whitespace is the Unicode
# space, line and paragraph separators except the no-break spaces U+00A0,
# U+2007 and U+202F, plus tab, line feed, vertical tab, form feed, carriage
# return and U+001C..U+001F.  Java regex names this class directly.
NOT_JVM_WHITESPACE = r"\P{javaWhitespace}"

# Characters stripped from both ends of a country name to form its key:
# JVM whitespace and the three no-break spaces.
EDGE_SPACE = r"[\p{javaWhitespace}\x{00A0}\x{2007}\x{202F}]"


def has_visible_char(col: Column) -> Column:
    """True when the string is not null and has a non-whitespace character."""
    return col.isNotNull() & col.rlike(NOT_JVM_WHITESPACE)


def country_key(col: Column) -> Column:
    """Country name trimmed of JVM whitespace and no-break spaces, lower-cased."""
    stripped = F.regexp_replace(col, f"^{EDGE_SPACE}+|{EDGE_SPACE}+$", "")
    return F.lower(stripped)


def is_wellformed_text(col: Column) -> Column:
    """Text present and a valid UTF-8 byte sequence."""
    return col.isNotNull() & F.is_valid_utf8(col)


def has_non_ascii(col: Column) -> Column:
    """Contains a character above U+007F."""
    return col.rlike(r"[^\x{0000}-\x{007F}]")


def is_blank(col: Column) -> Column:
    """Not null and empty or only JVM whitespace."""
    return col.isNotNull() & ~col.rlike(NOT_JVM_WHITESPACE)
