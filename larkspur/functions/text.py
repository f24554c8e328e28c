"""Column expressions for splitting and inspecting text.

Splitting follows the rule line-oriented programs commonly rely on
(``String.split`` on a literal delimiter): inner and leading empty tokens are
kept, trailing empty tokens are dropped, an empty string gives one empty token
and a string made only of delimiters gives none. Everything here is a built-in
Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_REGEX_META = set("\\^$.|?*+()[]{}")


def _literal_regex(delimiter: str) -> str:
    """A regex matching ``delimiter`` literally; a single plain character is kept
    as is, which lets the JVM split without running a regex engine."""
    if len(delimiter) == 1 and delimiter not in _REGEX_META:
        return delimiter
    return "\\Q" + delimiter + "\\E"


def split_keep_inner(col: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter; trailing empty tokens dropped, others kept."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = _literal_regex(delimiter)
    if len(delimiter) == 1:
        stripped = F.rtrim(c, F.lit(delimiter))
    else:
        stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def split_non_empty(col: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter and drop every empty token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, _literal_regex(delimiter), -1), lambda t: t != "")


def field(tokens: Column, index: int) -> Column:
    """The 0-based ``index``-th token, or null when the list is shorter."""
    return F.get(tokens, index)


def first_code_point(col: Column | str) -> Column:
    """First Unicode code point of a string as a one-character string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 1)
