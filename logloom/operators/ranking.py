"""Ranking, top-N and ordered-list operators.

Ties are always broken by explicit ascending keys, so every result is
deterministic.  Top-N filters are written as ``row_number() <= n`` which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: each map task keeps
only its local top N of every group, so a huge group never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.ordering import SortKey, order_struct
from logloom.session import checkpointed


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "rk",
) -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long"))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rk",
) -> DataFrame:
    """At most ``n`` rows per group; tied rows each take a place."""
    return with_rank(df, partition_by, order_by, rank_col).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows of a global order with their 1-based place.

    ``orderBy(...).limit(n)`` is planned as ``TakeOrderedAndProject``: every task
    keeps a bounded heap of ``n`` rows and only those reach the final merge.
    The place is then numbered over at most ``n`` rows.
    """
    head = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return head.withColumn(pos_col, F.row_number().over(w).cast("long"))


def global_position(df: DataFrame, order_by: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """1-based place of every row in a total order, computed in parallel.

    A window without ``partitionBy`` would pull all rows into one task.  Instead
    rows are range-partitioned and sorted once and fixed in a reliable checkpoint:
    a second sort could draw other partition bounds.  The place is the number of
    rows in earlier partitions plus the row's place in its own, which Spark's
    increasing ids hold in their lower 33 bits.
    """
    fixed = checkpointed(df.orderBy(*order_by))
    numbered = fixed.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition: safe to broadcast whatever the data size.
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + local + 1)
        .drop("_part", "_offset", "_id")
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The first row of every key under ``order``, as a map-side-combinable aggregate.

    Equivalent to ``row_number() over (partition by keys order by ...) = 1`` with
    a total order, but a hot key is reduced on the map side instead of being
    sorted whole in one task.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    payload = F.struct(*[F.col(c) for c in columns]).alias("row")
    picked = df.groupBy(*keys).agg(
        F.min(F.struct(order_struct(order, types).alias("o"), payload)).alias("_best")
    )
    return picked.select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in columns])


def top_n_distinct_values(
    df: DataFrame,
    group: str,
    item: str,
    measure: str,
    n: int,
    rank_col: str = "rk",
) -> DataFrame:
    """One item for each of a group's ``n`` highest distinct measures.

    Items sharing a measure collapse into the smallest item, so counts
    5, 5, 3 give two rows (5 and 3) rather than the two tied items.
    """
    collapsed = df.groupBy(group, measure).agg(F.min(item).alias(item))
    ranked = top_n_per_group(collapsed, [group], [F.col(measure).desc()], n, rank_col)
    return ranked.select(group, item, measure, rank_col)


def ranked_list(
    df: DataFrame,
    group: str,
    item: str,
    measure: str,
    list_col: str,
) -> DataFrame:
    """One row per group holding all its (item, measure) pairs, highest measure first.

    The list is the output itself, so each group's distinct items are gathered
    into one row; the input should already be aggregated to one row per item.
    Sorting uses the negated measure, then the item ascending.
    """
    packed = df.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct((-F.col(measure)).alias("neg"), F.col(item).alias("item")))).alias(
            "_sorted"
        )
    )
    return packed.select(
        group,
        F.transform(
            "_sorted",
            lambda e: F.struct(e["item"].alias(item), (-e["neg"]).alias(measure)),
        ).alias(list_col),
    )
