"""Token sequences in a keyed random order, as shards of records of one size.

Texts are encoded, packed end to end into sequences of equal length, and dealt
to global slots by a keyed permutation.  Each slot lies at a known shard and byte
offset, so a reader can go through the shards sequentially, and resume anywhere
by arithmetic alone.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import ship_code, staged
from logloom.llm.token_packing import TokenPacking
from logloom.llm.word_memo import WordMemo

# The split pattern of the vocabulary files that this module reads.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 2048
SHARD_BYTES = 32 << 20
TOKEN_TYPE = "<u2"
# Records read from a shard at once.
READ_RECORDS = 256
# Texts, and characters of each, that tell which tokens are frequent; this only affects how short sequences are stored.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 5000
ROUNDS = 6


def _parted(pair: str) -> bool:
    """The split pattern ends a token between a letter and one of these marks."""
    return pair[0].isalpha() and pair[1] in ".,;:!?)"


@lru_cache(maxsize=2)
def _memo(ranks: bytes) -> tuple[WordMemo, int]:
    """An encoder of the rank file's vocabulary, and the id that ends a text."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, io.BytesIO(ranks))}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return WordMemo(lambda text: np.array(encoding.encode_ordinary(text), TOKEN_TYPE), _parted), len(table)


def token_packing(docs: DataFrame, ranks_file: str) -> TokenPacking:
    """A packing made for the tokens that are frequent in some of the texts."""
    with open(ranks_file, "rb") as f:
        memo, _ = _memo(f.read())
    some = docs.where("text IS NOT NULL").select(F.left(F.col("text").cast("string"), F.lit(SAMPLE_CHARS))).limit(SAMPLE_TEXTS)
    ids = np.frombuffer(b"".join(memo.text_ids(r[0]) for r in some.collect()), TOKEN_TYPE)
    found, counts = np.unique(ids, return_counts=True)
    return TokenPacking(found[np.argsort(-counts, kind="stable")])


def packed_sequences(docs: DataFrame, ranks_file: str, packing: TokenPacking, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the tokens of all texts into sequences of ``length`` tokens.

    Each text is followed by the end token; a partition's last sequence is filled up
    with end tokens.  Returns ``part`` and ``number`` (which name a sequence),
    ``doc_ids`` (texts with tokens in it, in order) and ``packed`` (little-endian
    16-bit ids, made short by ``packing``).
    Null texts give no tokens and no end token.
    """
    ship_code(docs.sparkSession)
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    stride = length * np.dtype(TOKEN_TYPE).itemsize

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, end = _memo(ranks.value)
        end_token = np.array([end], TOKEN_TYPE).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        waiting, owners = b"", []  # tokens not yet sent, and (text, where it ends) for each

        def cut(upto: int) -> pa.RecordBatch:
            nonlocal waiting, owners, number
            rows, at = [], 0
            for start in range(0, upto, stride):
                inside = []
                while at < len(owners) and owners[at][1] <= start:
                    at += 1
                look = at
                while look < len(owners) and (look == at or owners[look - 1][1] < start + stride):
                    inside.append(owners[look][0])
                    look += 1
                rows.append((part, number, inside))
                number += 1
            packed = packing.pack(np.frombuffer(waiting[:upto], TOKEN_TYPE).reshape(-1, length))
            waiting = waiting[upto:]
            owners = [(doc, stop - upto) for doc, stop in owners if stop > upto]
            columns = [*(zip(*rows) if rows else [[]] * 3), packed]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            pieces, stop = [waiting], len(waiting)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text is not None:
                    ids = memo.text_ids(text) + end_token
                    stop += len(ids)
                    pieces.append(ids)
                    owners.append((doc, stop))
            waiting = b"".join(pieces)
            yield cut(len(waiting) // stride * stride)
        if waiting:
            waiting += end_token * ((stride - len(waiting)) // len(end_token))
            yield cut(stride)

    names = ["part", "number", "doc_ids", "packed"]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(pack, "part int, number long, doc_ids array<long>, packed binary")


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of ``range(size)`` sends each index.

    A balanced Feistel network permutes the next power of four; an index that
    lands beyond ``size`` is sent through it again until it falls inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    out = np.array(index, np.uint64)
    moving = np.arange(len(out))
    while len(moving):
        left, right = out[moving] >> half, out[moving] & mask
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[moving] = left << half | right
        moving = moving[out[moving] >= size]
    return out.astype(np.int64)


def training_order(
    docs: DataFrame,
    ranks_file: str,
    key: int,
    length: int = SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, TokenPacking]:
    """All token sequences of ``docs``, each in its slot of the training order.

    Returns ``shard``, ``slot`` (gapless from 0 over all shards), ``byte_offset``
    (in the shard), ``doc_ids`` and ``packed``, with the packing of these.  Every partition holds whole shards
    with slots ascending.  The same key gives the same order for rows that are read in
    the same partitions; other partitions pack the texts into other sequences.  Null texts
    take no part, an empty text gives its end token, repeated rows stay repeated,
    and an empty table gives no sequences.
    """
    packing = token_packing(docs, ranks_file)
    sequences = staged(packed_sequences(docs, ranks_file, packing, length), "sequences")
    counts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    stride = length * np.dtype(TOKEN_TYPE).itemsize
    per_shard = max(1, shard_bytes // stride)
    # One row for each partition of the input: small enough to send to every task.
    placed = sequences.join(F.broadcast(starts), "part").withColumn("slot", slot_of(F.col("first") + F.col("number")))

    laid = (
        placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
        .select("shard", "slot", (F.col("slot") % per_shard * stride).alias("byte_offset"), "doc_ids", "packed")
        .repartitionById(max(1, -(-size // per_shard)), F.col("shard"))
        .sortWithinPartitions("slot")
    )
    return laid, packing


def write_shards(ordered: DataFrame, packing: TokenPacking, folder: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Write each shard of ``training_order`` to ``folder`` as one file of records.

    ``folder`` is a path or address that pyarrow can open on every executor.  A
    file appears under its name only when it is whole, so a repeated task does no
    harm.  Returns shard, path, records, first_slot, and the ``doc_ids`` of each record.
    """
    ship_code(ordered.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        shard, sink, done, first, owners = None, None, [], 0, []

        def close() -> None:
            if sink is not None:
                sink.close()
                path = f"{root}/shard-{shard:05d}.bin"
                files.move(f"{path}.{attempt}", path)
                done.append((shard, path, len(owners), first, owners))

        for batch in batches:
            for number, slot, doc_ids, packed in zip(*(batch[c] for c in ("shard", "slot", "doc_ids", "packed"))):
                if number != shard:
                    close()
                    shard, first, owners = number, slot, []
                    sink = files.open_output_stream(f"{root}/shard-{shard:05d}.bin.{attempt}")
                sink.write(packing.unpack(packed, length).astype(TOKEN_TYPE).tobytes())
                owners.append(doc_ids.tolist())
        close()
        yield pd.DataFrame(done, columns=["shard", "path", "records", "first_slot", "doc_ids"])

    schema = "shard int, path string, records long, first_slot long, doc_ids array<array<long>>"
    return ordered.select("shard", "slot", "doc_ids", "packed").mapInPandas(write, schema)


def read_shards(written: DataFrame, folder: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The rows of ``training_order`` with their ``tokens``, read from the files that ``write_shards`` put into ``folder``.

    ``written`` is what ``write_shards`` returned, kept in a table: computing it anew would
    write the files again.
    """
    ship_code(written.sparkSession)
    stride = length * np.dtype(TOKEN_TYPE).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_stream(row["path"]) as source:
                for at in range(0, row["records"], READ_RECORDS):
                    some = range(at, min(at + READ_RECORDS, row["records"]))
                    columns = [
                        [row["shard"]] * len(some),
                        [row["first_slot"] + i for i in some],
                        [i * stride for i in some],
                        row["doc_ids"][at : some.stop],
                        [source.read(stride) for _ in some],
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["shard", "slot", "byte_offset", "doc_ids", "tokens"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    return written.mapInArrow(read, "shard int, slot long, byte_offset long, doc_ids array<long>, tokens binary")
