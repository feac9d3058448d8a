"""IPv4 text to number, as a Catalyst expression.

The dotted parts are folded left to right: ``num = (num << 8) | part``, starting
from 0.  Like the classic log tools this does not check the number of parts or
their size, so ``'1.2.3'`` is 66051 and ``'1.2.3.256'`` ORs 256 into the last
byte.  A part that is not a non-empty run of ASCII digits makes the address
malformed (NULL); trailing empty parts (``'1.2.3.4.'``) are dropped first.

Part ``i`` of ``n`` ends up shifted left by ``8 * (n - 1 - i)`` bits, and the
repeated 8-bit shifts push everything beyond 64 bits out, so only the last eight
parts can contribute.  The fold is therefore written as eight fixed shifts OR-ed
together: plain column arithmetic that stays inside generated code, unlike a
higher-order ``aggregate``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import ASCII_DIGITS, _col, split_fields

# Dotted runs of ASCII digits, nothing else.
DOTTED_DIGITS = r"\A[0-9]+(\.[0-9]+)*\z"
# A part that may not fit a signed 64-bit number.  An address with a part that
# really doesn't fit can't be converted and counts as malformed.
LARGE_PART = r"[1-9][0-9]{18}"
# Parts that can still reach the 64-bit result.
LIVE_PARTS = 8


def _fold_general(parts: Column) -> Column:
    return F.aggregate(
        parts,
        F.lit(0).cast("long"),
        lambda acc, p: F.shiftleft(acc, 8).bitwiseOR(p.try_cast("long")),
    )


def ipv4_parts(c: Column | str) -> Column:
    """The dotted parts of an address, trailing empty parts dropped; NULL when malformed.

    An address made only of dots has no parts (and folds to 0).
    """
    ip = _col(c)
    stripped = F.rtrim(ip, F.lit("."))
    only_dots = (stripped == F.lit("")) & (ip != F.lit(""))
    parts = F.split(stripped, r"\.", -1)
    fits = ~stripped.rlike(LARGE_PART) | F.forall(parts, lambda p: p.try_cast("long").isNotNull())
    return F.when(only_dots, F.array().cast("array<string>")).when(stripped.rlike(DOTTED_DIGITS) & fits, parts)


def fold_parts(parts: Column | str) -> Column:
    """``(num << 8) | part`` over the parts, as eight fixed shifts."""
    parts = _col(parts)
    last = F.size(parts) - 1

    def term(back: int) -> Column:
        index = last - F.lit(back)
        shifted = F.shiftleft(F.get(parts, index).try_cast("long"), 8 * back)
        return F.when(index >= 0, shifted).otherwise(F.lit(0).cast("long"))

    return F.when(parts.isNotNull(), reduce(lambda a, b: a.bitwiseOR(b), [term(k) for k in range(LIVE_PARTS)]))


def ipv4_to_long(c: Column | str) -> Column:
    """Fold a dotted IPv4 text into a BIGINT, NULL when malformed or NULL.

    For large inputs prefer :func:`with_ipv4_number`, which splits the address
    once per row instead of once per term.
    """
    return fold_parts(ipv4_parts(c))


def with_ipv4_number(df: DataFrame, ip: Column | str, out: str, drop_malformed: bool = False) -> DataFrame:
    """Add ``out`` = the folded number of ``ip``, splitting each address once.

    The parts are a column of their own in one projection and folded in the
    next; Spark keeps the two projections apart because merging them would
    repeat the split.  With ``drop_malformed`` rows whose address is malformed
    are removed by a filter on the parts, which is cheap to push to the scan.
    """
    with_parts = df.withColumn("_ip_parts", ipv4_parts(ip))
    if drop_malformed:
        with_parts = with_parts.where(F.col("_ip_parts").isNotNull())
    return with_parts.withColumn(out, fold_parts("_ip_parts")).drop("_ip_parts")


def ipv4_to_long_general(c: Column | str) -> Column:
    """The same fold written only with ``aggregate``; tests check the fast form against it."""
    parts = split_fields(_col(c), ".")
    well_formed = F.forall(parts, lambda p: p.rlike(ASCII_DIGITS))
    return F.when(well_formed, _fold_general(parts))
