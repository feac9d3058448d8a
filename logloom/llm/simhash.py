"""Near-duplicate texts by SimHash fingerprints, compared bit by bit in parallel.

A text's fingerprint has a bit set where over half of its shingles' hashes have
it.  Two fingerprints link when few enough bits differ.  To find the links among
all fingerprints, their bits are cut into ``radius + 2`` blocks: fingerprints
within the radius agree on at least two blocks, so each pair of blocks makes a
bucket in which candidates meet.  A bucket is held bit-sliced: one machine word
has the same bit of 64 fingerprints.  One fingerprint is compared with all 64 at
once by adding up differing bits in carry-save counters, and a word is abandoned
as soon as all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.storage import ship_code, staged

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
# Buckets with more different fingerprints are linked through shared neighbours
# instead, which takes no comparisons.
BUCKET_ROWS = 1024
# Planes between two looks at which words can be abandoned.
LOOK_EVERY = 8
# Comparisons of a fingerprint with a word that are made at once.
COMPARISONS = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text over word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[last:].tolist())), np.uint64, len(words) - last
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row_no and ``fp``, the fingerprint's 64 bits as a signed number."""
    ship_code(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            columns = [batch.column(0), batch.column(2), pa.array(marks.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_no", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "row_no")
    return texts.mapInArrow(scan, "doc_id long, row_no long, fp long")


def bit_planes(marks: np.ndarray) -> np.ndarray:
    """Rows of 64 fingerprints turned over: word b of a row has bit b of all 64."""
    bits = np.unpackbits(marks.view(np.uint8).reshape(len(marks), BITS, 8), axis=2, bitorder="little")
    turned = np.ascontiguousarray(bits.transpose(0, 2, 1))
    return np.ascontiguousarray(np.packbits(turned, axis=2, bitorder="little")).view(np.uint64)[:, :, 0]


def close_lanes(
    planes: np.ndarray, query: np.ndarray, word: np.ndarray, barred: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each fingerprint ``query[i]`` with the 64 in row ``word[i]`` of the planes.

    Lanes set in ``barred[i]`` don't count.  Returns pairs (i, lane) of close ones.
    """
    alive, over = np.arange(len(query)), barred.copy()
    levels = [np.zeros(len(query), np.uint64) for _ in range(max(1, radius.bit_length()))]
    for bit in range(BITS):
        carry = planes[word[alive], bit] ^ (np.uint64(0) - ((query[alive] >> np.uint64(bit)) & np.uint64(1)))
        for level, kept in enumerate(levels):
            levels[level], carry = kept ^ carry, kept & carry
        over |= carry
        if bit % LOOK_EVERY == LOOK_EVERY - 1:
            over |= _exceeds(levels, radius)
            still = over != ~np.uint64(0)
            alive, over, levels = alive[still], over[still], [x[still] for x in levels]
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    found, lanes = np.nonzero(near)
    return alive[found], lanes


def _exceeds(levels: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose counter, spread over ``levels``, is larger than ``radius``."""
    more, same = np.zeros_like(levels[0]), ~np.zeros_like(levels[0])
    for level in reversed(range(len(levels))):
        if radius >> level & 1:
            same = same & levels[level]
        else:
            more, same = more | (same & levels[level]), same & ~levels[level]
    return more


def bucket_links(keys: np.ndarray, marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All close pairs among fingerprints of equal key; rows are sorted by key."""
    index = np.arange(len(keys))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    words = -(-sizes // BITS)
    place = index - np.repeat(first, sizes)
    first_word = np.repeat(np.cumsum(words) - words, sizes)
    own_word, lane = first_word + place // BITS, place % BITS
    table = np.zeros((words.sum(), BITS), np.uint64)
    row = np.zeros((words.sum(), BITS), np.int64)
    table[own_word, lane], row[own_word, lane] = marks, index
    planes = bit_planes(table)
    # Each fingerprint meets those before it: whole earlier words, and the lower lanes of its own.
    count = own_word - first_word + 1
    query = np.repeat(index, count)
    word = np.repeat(first_word, count) + np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
    lower = (np.uint64(1) << lane.astype(np.uint64)) - np.uint64(1)
    barred = np.where(word == own_word[query], ~lower[query], np.uint64(0))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(query), COMPARISONS):
        some = slice(at, at + COMPARISONS)
        found, lanes = close_lanes(planes, marks[query[some]], word[some], barred[some], radius)
        left.append(query[some][found])
        right.append(row[word[some][found], lanes])
    return marks[np.concatenate(left)], marks[np.concatenate(right)]


def _block_masks(radius: int) -> list[int]:
    """Masks of every two of ``radius + 2`` blocks of the bits."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _within(flips: int) -> Column:
    """All numbers that differ from ``fp`` in at most ``flips`` bits."""
    near = F.array(F.col("fp"))
    step = F.array(F.lit(0), *(F.lit(_signed(1 << b)) for b in range(BITS)))
    for _ in range(flips):
        near = F.array_distinct(F.flatten(F.transform(near, lambda x: F.transform(step, lambda f: x.bitwiseXOR(f)))))
    return near


def _links_by_neighbours(marks: DataFrame, radius: int) -> DataFrame:
    """Links that join all fingerprints within the radius, without comparing any two.

    Two marks are within ``radius`` bits just if some number lies within half the
    radius, rounded down, of one and half, rounded up, of the other.  All marks near
    such a number are linked to the smallest of those nearest to it.
    """
    inner = marks.select("fp", F.explode(_within(radius // 2)).alias("near"))
    lowest = staged(inner.groupBy("near").agg(F.min("fp").alias("low")), "lowest-near")
    outer = marks.select("fp", F.explode(_within((radius + 1) // 2)).alias("near"))
    return outer.join(lowest, "near").select(F.col("fp").alias("a"), F.col("low").alias("b"))


def fingerprint_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join every two different values of ``fp`` within ``radius`` bits."""
    ship_code(marks.sparkSession)
    masks = F.array(*(F.struct(F.lit(i).alias("no"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(_block_masks(radius))))
    keyed = marks.select("fp", F.explode(masks).alias("m")).select(
        "fp", F.xxhash64("m.no", F.col("fp").bitwiseAND(F.col("m.mask"))).alias("key")
    )
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    sizes = staged(sizes.select(F.col("key").alias("bucket"), "n"), "bucket-sizes")
    met = keyed.join(sizes, F.col("key") == F.col("bucket"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"key": np.empty(0, np.int64), "fp": np.empty(0, np.int64)})
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            whole = rows["key"].to_numpy() != rows["key"].iloc[-1]
            held = rows[~whole]
            yield linked(rows[whole])
        yield linked(held)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < 2:
            return pd.DataFrame({"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})
        a, b = bucket_links(rows["key"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    small = met.where(F.col("n") <= BUCKET_ROWS).select("key", "fp").repartition("key").sortWithinPartitions("key")
    direct = small.mapInPandas(compare, "a long, b long")
    crowded = staged(met.where(F.col("n") > BUCKET_ROWS).select("fp").distinct(), "crowded")
    return direct.union(_links_by_neighbours(crowded, radius)).where("a != b").distinct()


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, row_no, fp, component_id and ``group`` (which tells components apart) of every row.

    Components can share their component_id, as different texts can share a doc_id.
    """
    marks = staged(fingerprints(docs, shingle_words), "fingerprints")
    firsts = staged(marks.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(firsts.select("fp"), radius))
    rooted = firsts.join(roots, firsts["fp"] == roots["node"], "left").select(
        "fp", "first_doc", F.coalesce("root", "fp").alias("root")
    )
    rooted = staged(rooted, "rooted")
    lowest = rooted.groupBy(F.col("root").alias("group")).agg(F.min("first_doc").alias("component_id"))
    named = staged(
        rooted.join(lowest, F.col("root") == F.col("group")).select(F.col("fp").alias("mark"), "group", "component_id"),
        "components",
    )
    return marks.join(named, F.col("fp") == F.col("mark")).drop("mark")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that links lead to.  Texts without words,
    null ones among them, share fingerprint zero and so link to each other.
    Repeated rows give repeated results; an empty table gives none.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_no"))
    return _grouped(rows, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest doc_id.

    Of rows that share this doc_id one stays.  A row without doc_id stays only for a
    group that has none.  Groups are told apart by their texts alone, so different
    texts stay even if they share a doc_id or have none.
    """
    # Written once, so that a row has the same number whenever it is read.
    rows = staged(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")), "numbered")
    found = _grouped(rows.select("row.doc_id", "row.text", "row_no"), shingle_words, radius)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
    keepers = staged(found.groupBy("group").agg(first.alias("first")).select(F.col("first.row_no").alias("keeper")), "keepers")
    # Both sides grow with the corpus, so neither is ever sent to all tasks.
    return rows.join(keepers.hint("merge"), F.col("row_no") == F.col("keeper")).select("row.*")
