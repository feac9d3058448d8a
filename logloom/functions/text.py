"""Column expressions for splitting delimited text lines.

Log lines in this project are split the way the JVM's ``String.split`` does with
a single-character delimiter: leading and inner empty fields are kept, trailing
empty fields are dropped, an empty string gives one empty field and a string made
only of delimiters gives no field at all.  Spark's ``split`` keeps trailing empty
fields, so :func:`split_fields` strips them before splitting.

Everything here is a native Catalyst expression, so it runs inside whole-stage
code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A non-empty run of ASCII digits and nothing else.  ``\A`` and ``\z`` anchor the
# whole string; ``$`` would also accept a trailing line break.
ASCII_DIGITS = r"\A[0-9]+\z"

# A field with this text means NULL in Hive's text files.
HIVE_NULL = "\\N"

# Characters with a meaning of their own in a regex.
REGEX_MARKS = ".$|()[{^?*+\\"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(literal: str) -> str:
    """Java regex that matches ``literal`` exactly.

    The JVM splits on one plain or backslash-escaped character without its regex engine.
    """
    if len(literal) == 1:
        return "\\" + literal if literal in REGEX_MARKS else literal
    return "\\Q" + literal + "\\E"


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split on a one-character delimiter, dropping trailing empty fields."""
    if len(delimiter) != 1:
        raise ValueError("split_fields takes a single-character delimiter")
    c = _col(c)
    stripped = F.rtrim(c, F.lit(delimiter))
    only_delimiters = (stripped == F.lit("")) & (c != F.lit(""))
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(
        F.split(stripped, quote_regex(delimiter), -1)
    )


def split_field(c: Column | str, delimiter: str, index: int) -> Column:
    """Field ``index`` of :func:`split_fields`, NULL when absent, without building the array.

    Long lines (query strings of thousands of characters) are only scanned, so
    taking one field stays cheap.
    """
    if len(delimiter) != 1:
        raise ValueError("split_field takes a single-character delimiter")
    c = _col(c)
    stripped = F.rtrim(c, F.lit(delimiter))
    delimiters = F.length(stripped) - F.length(F.replace(stripped, F.lit(delimiter), F.lit("")))
    value = F.substring_index(F.substring_index(stripped, delimiter, index + 1), delimiter, -1)
    if index == 0:
        present = ~((stripped == F.lit("")) & (c != F.lit("")))
    else:
        present = delimiters >= index
    return F.when(present, value)


def split_all(c: Column | str, delimiter: str) -> Column:
    """Split on a delimiter keeping every field, trailing empty ones included."""
    return F.split(_col(c), quote_regex(delimiter), -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split array, NULL when the array is shorter."""
    return F.get(fields, index)


def is_ascii_digits(c: Column | str) -> Column:
    """True when the value is a non-empty run of ASCII digits (NULL stays NULL)."""
    return _col(c).rlike(ASCII_DIGITS)


def hive_null(c: Column | str) -> Column:
    """Hive text convention: a field that is exactly ``\\N`` means NULL."""
    c = _col(c)
    return F.when(c == F.lit(HIVE_NULL), F.lit(None).cast("string")).otherwise(c)


def tokens(c: Column | str) -> Column:
    """Words of a message: split on single spaces with trailing empties dropped.

    ``'a  b'`` gives ``a, '', b``; ``' a'`` gives ``'', a``; ``''`` gives one
    empty token and ``'   '`` none.  Tabs, line breaks, punctuation and case stay
    inside the tokens.
    """
    return split_fields(c, " ")
