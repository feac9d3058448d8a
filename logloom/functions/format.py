"""Rendering rows as text lines and reading small parameter maps.

The classic jobs wrote their results with the JVM's default rendering of tuples
and lists: ``(k,n)``, ``((k,item),n)`` and ``(k,List((item,n), (item,n)))``.
These helpers build the same lines with native string expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import _col


def tuple_text(*parts: Column | str) -> Column:
    """``(a,b,...)`` with NULL printed as ``null``, as a JVM tuple prints."""
    cols = [F.coalesce(_col(p).cast("string"), F.lit("null")) for p in parts]
    return F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")"))


def list_text(items: Column | str, render) -> Column:
    """``List(x, y, ...)`` where ``render`` maps an array element to its text."""
    return F.concat(
        F.lit("List("), F.array_join(F.transform(_col(items), render), ", "), F.lit(")")
    )


def map_value(params: Mapping[str, str], key: str) -> Column:
    """A required entry of a small parameter map, as a literal.

    The value travels inside the query plan, so every task receives it with its
    code and no per-row lookup happens.  A missing key fails before any job runs.
    """
    if key not in params:
        raise KeyError(f"parameter map has no entry {key!r}")
    return F.lit(params[key])
