"""Sort keys that let an aggregate pick "the first row" under any sort order.

Picking one row per key with a window (``row_number() ... = 1``) sends every row
of a key to one task, so a hot key (a crawler that owns a tenth of a log) lands
on a single executor.  ``min`` over a struct of sort keys is an ordinary
aggregate instead: it runs partially on the map side, so a hot key shrinks to
one row per input partition before the shuffle.

``min`` orders struct fields ascending with NULL first, so each sort column is
turned into a pair (NULL flag, key) whose ascending order is the wanted one.
A descending text column uses the complement of its UTF-8 bytes, written as hex
digits and closed by a ``'Z'`` (above every hex digit) so that a prefix sorts
after its longer extensions, exactly reversing code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from logloom.functions.text import _col

HEX_DIGITS = "0123456789ABCDEF"
HEX_COMPLEMENT = "FEDCBA9876543210"


def descending_text_key(c: Column | str) -> Column:
    """A string whose ascending order is the descending code-point order of ``c``."""
    return F.concat(F.translate(F.hex(_col(c)), HEX_DIGITS, HEX_COMPLEMENT), F.lit("Z"))


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order: direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, True, nulls_last)


def _ascending_key(key: SortKey, dtype: DataType) -> Column:
    c = F.col(key.column)
    if not key.descending:
        return c
    if isinstance(dtype, StringType):
        return descending_text_key(c)
    if isinstance(dtype, IntegralType):
        return -c.cast("decimal(38,0)")
    if isinstance(dtype, NumericType):
        return -c
    raise TypeError(f"no descending key for {dtype.simpleString()} column {key.column!r}")


def order_struct(keys: Sequence[SortKey], types: dict[str, DataType]) -> Column:
    """Struct whose ascending order (NULL flags first) is the given sort order."""
    fields = []
    for i, key in enumerate(keys):
        flag = F.col(key.column).isNull()
        fields.append((flag if key.nulls_last else ~flag).alias(f"n{i}"))
        fields.append(_ascending_key(key, types[key.column]).alias(f"k{i}"))
    return F.struct(*fields)
