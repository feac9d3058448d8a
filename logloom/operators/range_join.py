"""Point-in-interval joins as bucketed equi-joins.

A plain ``BETWEEN`` join has no equality key, so Spark can only plan it as a
nested loop that compares every point with every interval.  Here both sides get
an equality key instead: every interval is exploded over the buckets
``start >> bits .. end >> bits`` it touches, every point gets its single bucket
``point >> bits``, and the join is on the bucket with the ``BETWEEN`` kept inside
the join condition, so a left join still keeps points that match nothing.  A
point has exactly one bucket, so no match is produced twice.

``bits`` trades the explosion of wide intervals against the number of intervals
sharing a bucket; :func:`choose_bucket_bits` picks the finest bucketing whose
explosion stays within a bound, from one aggregate over the interval table.
The exploded interval table is broadcast only when its row count is proven small;
otherwise both sides shuffle on the bucket (and AQE splits a hot bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import DEFAULT_BROADCAST_ROWS

CANDIDATE_BITS = (4, 8, 12, 16, 20, 24, 28, 32, 40, 48, 56, 62)
# Exploded rows allowed per interval (on top of a fixed allowance) when choosing bits.
EXPANSION_PER_INTERVAL = 4
EXPANSION_ALLOWANCE = 1 << 16


class OverlappingRangesError(ValueError):
    """Raised when a lookup needs disjoint ranges but some overlap."""


def valid_ranges(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Intervals that can match anything: both bounds present and start <= end."""
    return ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def choose_bucket_bits(ranges: DataFrame, start: str, end: str) -> int:
    """Smallest candidate shift whose exploded interval count stays bounded."""
    return plan_buckets(ranges, start, end)[0]


def plan_buckets(ranges: DataFrame, start: str, end: str, bits: int | None = None) -> tuple[int, int]:
    """The bucket shift to use and the number of exploded rows it gives, from one aggregate."""
    r = valid_ranges(ranges, start, end)
    aggs = [F.count(F.lit(1)).alias("n")]
    candidates = CANDIDATE_BITS if bits is None else (bits,)
    for b in candidates:
        width = F.shiftright(F.col(end), b) - F.shiftright(F.col(start), b) + F.lit(1)
        aggs.append(F.sum(width.cast("decimal(38,0)")).alias(f"b{b}"))
    row = r.agg(*aggs).first()
    n = row["n"] or 0
    bound = EXPANSION_PER_INTERVAL * n + EXPANSION_ALLOWANCE
    for b in candidates:
        total = int(row[f"b{b}"] or 0)
        if bits is not None or total <= bound:
            return b, total
    last = candidates[-1]
    return last, int(row[f"b{last}"] or 0)


def explode_buckets(ranges: DataFrame, start: str, end: str, bits: int, bucket_col: str) -> DataFrame:
    """One row per (interval, bucket it touches)."""
    return valid_ranges(ranges, start, end).withColumn(
        bucket_col,
        F.explode(F.sequence(F.shiftright(F.col(start), bits), F.shiftright(F.col(end), bits))),
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    point: str,
    start: str,
    end: str,
    how: str = "left",
    bits: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    plan: tuple[int, int] | None = None,
) -> DataFrame:
    """Join each point to every interval with ``start <= point <= end`` (bounds inclusive).

    ``how`` is ``inner``, ``left`` (misses keep NULL interval columns),
    ``left_anti`` (points in no interval) or ``left_semi``.  Column names of the
    two sides must not clash.  ``plan`` is a ``(bits, exploded_rows)`` pair from
    :func:`plan_buckets` for callers that already computed it.
    """
    bits, exploded_rows = plan if plan is not None else plan_buckets(ranges, start, end, bits)
    exploded = explode_buckets(ranges, start, end, bits, "_range_bucket")
    # The exploded row count is known exactly, so the broadcast needs no extra pass.
    right = F.broadcast(exploded) if exploded_rows <= broadcast_rows else exploded
    left = points.withColumn("_point_bucket", F.shiftright(F.col(point), bits))
    cond = (
        (F.col("_point_bucket") == F.col("_range_bucket"))
        & (F.col(point) >= F.col(start))
        & (F.col(point) <= F.col(end))
    )
    joined = left.join(right, cond, how)
    drop = ["_point_bucket"] if how in ("left_anti", "left_semi") else ["_point_bucket", "_range_bucket"]
    return joined.drop(*drop)


def overlapping_pairs(
    ranges: DataFrame,
    id_col: str,
    start: str,
    end: str,
    same: list[str] | None = None,
    bits: int | None = None,
    plan: tuple[int, int] | None = None,
) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b`` whose inclusive intervals share an integer.

    Two intervals overlap exactly when the later-starting one's start lies
    inside the other, so each interval's start is range-joined against all
    intervals; the work is proportional to the overlaps found, never to all
    pairs.  Pairs equal on every column of ``same`` (identical repeated rows)
    are not reported.
    """
    same = same or [start, end]
    r = valid_ranges(ranges, start, end).select(id_col, start, end, *[c for c in same if c not in (start, end)])
    pts = r.select(*[F.col(c).alias(f"p_{c}") for c in r.columns])
    hits = range_join(pts, r, f"p_{start}", start, end, how="inner", bits=bits, plan=plan)
    hits = hits.where(F.col(f"p_{id_col}") != F.col(id_col))
    differs = F.lit(False)
    for c in same:
        differs = differs | ~F.col(f"p_{c}").eqNullSafe(F.col(c))
    hits = hits.where(differs)
    return (
        hits.select(
            F.least(F.col(f"p_{id_col}"), F.col(id_col)).alias(f"{id_col}_a"),
            F.greatest(F.col(f"p_{id_col}"), F.col(id_col)).alias(f"{id_col}_b"),
        )
        .distinct()
    )


def assert_disjoint(
    ranges: DataFrame,
    start: str,
    end: str,
    label: str,
    bits: int | None = None,
    plan: tuple[int, int] | None = None,
) -> None:
    """Fail when two distinct intervals overlap, which would make a lookup ambiguous.

    ``plan`` may be passed when ``ranges`` already holds distinct intervals.
    """
    distinct = valid_ranges(ranges, start, end).select(start, end, label).distinct()
    keyed = distinct.withColumn("_rid", F.monotonically_increasing_id())
    pairs = overlapping_pairs(keyed, "_rid", start, end, same=[start, end, label], bits=bits, plan=plan)
    if not pairs.isEmpty():
        raise OverlappingRangesError(
            "distinct ranges overlap, so a point could get more than one label"
        )


def range_lookup(
    points: DataFrame,
    ranges: DataFrame,
    point: str,
    start: str,
    end: str,
    label: str,
    default: str | None,
    check_disjoint: bool = True,
    bits: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Give every point exactly one label: the one of the interval containing it.

    Identical repeated intervals count once.  With ``check_disjoint`` the job
    fails on overlapping distinct intervals rather than pick one arbitrarily.
    A point in no interval gets ``default``.
    """
    dim = valid_ranges(ranges, start, end).select(start, end, label).distinct()
    plan = plan_buckets(dim, start, end, bits)
    if check_disjoint:
        assert_disjoint(dim, start, end, label, plan=plan)
    joined = range_join(points, dim, point, start, end, "left", broadcast_rows=broadcast_rows, plan=plan)
    out = joined.drop(start, end)
    if default is not None:
        out = out.withColumn(label, F.coalesce(F.col(label), F.lit(default)))
    return out
