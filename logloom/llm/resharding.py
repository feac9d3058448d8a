"""Moving to new shards with the fewest bytes moved.

Each file of the present table is an old shard.  Its rows are grouped into blocks.
The old shards' sizes and the new shards' capacities make a flow network in which
staying is free and each moved byte costs one.  Its cheapest flow says how many bytes
go from where to where, and blocks are chosen to carry them.  Files that lose nothing
stay as they are; only the rows of the others are written anew.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import fresh_dir

# Bytes that every document takes besides its text.
ROW_BYTES = 8
# Blocks are small against a new shard, and hold few enough rows to be put in order at once.
BLOCKS_PER_SHARD = 256
BLOCK_ROWS = 50_000
# Bytes that one task writes, about.
FILE_BYTES = 64 << 20


def cheapest_flow(sizes: Sequence[int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to move from old shard i to new shard j, as {(i, j): bytes}, staying ones included.

    Shards of equal number are the same place.  Successive shortest paths: each
    augments the flow along the cheapest open path, with costs kept non-negative by
    potentials.  Moved bytes pass through one hub, as a move costs the same wherever
    it leads, so the network grows with the number of shards, not of their pairs.
    ``capacities`` must sum to at least the sizes.  Meant for up to some thousand shards.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards can't hold all bytes")
    old, new = len(sizes), len(capacities)
    source, hub, sink = old + new, old + new + 1, old + new + 2
    arcs: list[list[int]] = []  # to, room, cost; the reverse arc is the next or the one before
    out: dict[int, list[int]] = defaultdict(list)

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            out[start].append(len(arcs))
            arcs.append([end, free, price])

    for i, size in enumerate(sizes):
        arc(source, i, size, 0)
        arc(i, hub, size, 1)
        if i < new:
            arc(i, old + i, size, 0)
    for j, capacity in enumerate(capacities):
        arc(hub, old + j, capacity, 0)
        arc(old + j, sink, capacity, 0)

    potential = [0] * (sink + 1)
    while True:
        far = [float("inf")] * (sink + 1)
        far[source], came, queue = 0, {}, [(0, source)]
        while queue:
            length, node = heapq.heappop(queue)
            if length > far[node]:
                continue
            for k in out[node]:
                end, free, price = arcs[k]
                longer = length + price + potential[node] - potential[end]
                if free and longer < far[end]:
                    far[end], came[end] = longer, k
                    heapq.heappush(queue, (longer, end))
        if far[sink] == float("inf"):
            break
        potential = [p + (f if f < float("inf") else far[sink]) for p, f in zip(potential, far)]
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        pushed = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= pushed
            arcs[k ^ 1][1] += pushed

    moves: dict[tuple[int, int], int] = {}
    leaving, arriving = [], []
    for i in range(old):
        for k in out[i]:
            end, _, price = arcs[k]
            carried = arcs[k ^ 1][1]
            if carried and end == hub and price == 1:
                leaving.append([i, carried])
            elif carried and k % 2 == 0 and end == old + i:
                moves[i, i] = carried
    arriving = [[arcs[k][0] - old, arcs[k ^ 1][1]] for k in out[hub] if k % 2 == 0 and arcs[k ^ 1][1]]
    while leaving:
        (i, left), (j, wanted) = leaving[-1], arriving[-1]
        moved = min(left, wanted)
        moves[i, j] = moves.get((i, j), 0) + moved
        for ends in (leaving, arriving):
            ends[-1][1] -= moved
            if not ends[-1][1]:
                ends.pop()
    return moves


def assign_blocks(blocks: Sequence[tuple[int, int, int, int]], capacities: Sequence[int]) -> list[tuple]:
    """Choose a new shard for every block (old shard, number, bytes, rows), following the cheapest flow.

    Old shards that are given up are all alike to the flow, so they are one node of its
    network, however many there are.  Large blocks go first, each to the shard that still
    awaits most of its old shard's bytes.  Returns (old shard, number, new shard, rows).
    """
    given_up = len(capacities)
    sizes = [0] * (given_up + 1)
    for old, _, size, _ in blocks:
        sizes[min(old, given_up)] += size
    awaited: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for (i, j), size in cheapest_flow(sizes, capacities).items():
        heapq.heappush(awaited[i], (-size, j))
    placed = []
    for old, number, size, rows in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        most, new = awaited[min(old, given_up)][0]
        heapq.heapreplace(awaited[min(old, given_up)], (most + size, new))
        placed.append((old, number, new, rows))
    return placed


def first_slots(placed: Sequence[tuple], staying: set[int]) -> list[tuple]:
    """Each moved block (old shard, number, new shard) with its first slot, behind the rows of a file that stays."""
    slots: dict[int, int] = defaultdict(int)
    moved = []
    for old, number, new, rows in sorted(placed, key=lambda p: (p[0] not in staying, p)):
        if old not in staying:
            moved.append((old, number, new, slots[new]))
        slots[new] += rows
    return moved


def byte_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """Deal the rows of ``docs``, as read from Parquet files, to ``shards`` shards of near equal bytes.

    The first files by name are taken for the present shards, the others are given up.  As few
    bytes as possible are moved.  Returns all columns of ``docs`` and ``slot`` (gapless from
    0 in each shard) and ``shard``, which replace older columns of these names.  Rows of
    files that lose nothing are read from there, the others from new files.  Blocks are told
    by the rows' places in their files, so null and repeated ids spread like others.  A
    null text counts as empty, repeated rows are all kept, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    located = file_places(docs)
    files, rows, total = located.agg(F.max("file_no"), F.count("*"), F.sum(byte_size(F.col("text")))).first()
    number = max(1, -(-max(shards * BLOCKS_PER_SHARD, rows // BLOCK_ROWS) // ((files or 0) + 1)))
    block = F.pmod(F.xxhash64("file_no", "row_no"), F.lit(number)).cast("int")
    sums = located.groupBy("file_no", block.alias("block"))
    sums = sums.agg(F.sum(byte_size(F.col("text"))).alias("bytes"), F.count("*").alias("rows"))
    # One line for each block: their number follows from the settings above, not from the rows of a group.
    total = total or 0
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    placed = assign_blocks([tuple(r) for r in sums.collect()], capacities)
    staying = set(range(shards)) - {old for old, _, new, _ in placed if old != new}
    plan = spark.createDataFrame(first_slots(placed, staying), "old_no int, block_no int, shard int, first_slot long")

    names = [c for c in docs.columns if c not in ("slot", "shard")]
    stays = F.col("file_no").isin(*staying) if staying else F.lit(False)
    kept = located.where(stays).select(F.struct(*names).alias("row"), F.col("row_no").alias("slot"), F.col("file_no").alias("shard"))
    moving = located.where(~stays).select(F.struct(*names).alias("row"), "file_no", "row_no", block.alias("block"))
    moving = moving.join(plan, (F.col("file_no") == F.col("old_no")) & (F.col("block") == F.col("block_no")))
    pieces = max(4, -(-total // shards // FILE_BYTES))
    piece = F.pmod(F.xxhash64("file_no", "block"), F.lit(pieces)).cast("int")
    within = Window.partitionBy("piece", "file_no", "block").orderBy("row_no")
    laid = moving.withColumn("piece", F.col("shard") * pieces + piece).repartitionById(shards * pieces, F.col("piece"))
    slotted = laid.withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1).select("row", "slot", "shard")
    out = os.path.join(fresh_dir(spark, "shards"), "rows")
    slotted.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(out)
    written = spark.read.schema(slotted.schema).parquet(out)
    return kept.union(written).select("row.*", "slot", "shard")


def file_places(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with ``file_no`` (by path) and ``row_no``, each row's place in its file."""
    located = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("row_no"))
    paths = sorted(r[0] for r in located.select("_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(paths, range(len(paths)))), "_name string, file_no int")
    return located.join(F.broadcast(numbers), F.col("_path") == F.col("_name")).drop("_path", "_name")
