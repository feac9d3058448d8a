"""Removal of passages that already stand in an earlier document, or earlier in the same one.

A window is a run of consecutive words.  A word goes if some window over it has the
same words as a window that starts earlier.  To compare few windows, each is tied to
the rarest-looking short run of words in it, its anchor: the one with the smallest
hash.  Equal windows have equal anchors.  Neighbouring windows mostly share one, and
together form a passage.  Only passages with the same anchor can have a window in
common.

Equal passages are told by their hashes.  Different ones with the same anchor form a
shard of reference texts.  Its passages are read in the order of the documents: each
runs through a suffix automaton of those before it, which tells at every word how many
of the last words stand in one of them, and is then added to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import ship_code, staged

WINDOW = 20
ANCHOR = 8
# An anchor with more different passages has each of their windows compared by itself.
SHARD_PASSAGES = 256
# Texts are hashed in blocks of about this many bytes; a passage seen in a task is remembered
# in one of so many places, so that its copies need not be sent on.
BLOCK_BYTES = 1 << 22
REMEMBERED = 1 << 18

FACTOR = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the words' hashes."""
    have, grown, size = None, words, 1
    done = 0
    while length:
        if length & 1:
            if have is None:
                have = grown
            else:
                left = have[: len(grown) - done] * np.uint64(pow(FACTOR, size, 1 << 64))
                have = left + grown[done : done + len(left)]
            done += size
        length >>= 1
        if length:
            grown = grown[: max(len(grown) - size, 0)] * np.uint64(pow(FACTOR, size, 1 << 64)) + grown[size:]
            size *= 2
    return have


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each place the place of the smallest of the next ``reach`` values, the first of equal ones."""
    best, size = np.arange(len(values)), 1
    while size < reach:
        step = min(size, reach - size)
        left, right = best[: max(len(best) - step, 0)], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        size += step
    return best


def passages(texts: pa.Array, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The passages of a block of texts: text number, first window, windows, anchor's and own hash."""
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    text = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(flat), 0)
    flat, text = flat.filter(real).dictionary_encode(), text[real.to_numpy(zero_copy_only=False)]
    if len(flat) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    known = np.array([xxhash.xxh64_intdigest(w) for w in flat.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    marks = known[flat.indices.to_numpy()]
    whole = run_hashes(marks, window)
    short = _mixed(run_hashes(marks, anchor))
    chosen = smallest_in_reach(short, window - anchor + 1)[: len(whole)]
    inside = text[: len(whole)] == text[window - 1 :]
    # Windows of one text with one anchor follow each other.
    first = inside & np.r_[True, (chosen[1:] != chosen[:-1]) | ~inside[:-1]]
    starts = np.flatnonzero(first)
    if not len(starts):
        return passages(texts[:0], window, anchor)
    last = inside & np.r_[first[1:] | ~inside[1:], True]
    ends = np.flatnonzero(last)
    shape = ((chosen[starts] - starts) * window + ends - starts).astype(np.uint64)
    own = _mixed(whole[starts] * np.uint64(FACTOR) + _mixed(whole[ends]) + shape)
    begin = np.searchsorted(text, text[starts])
    return text[starts], starts - begin, ends - starts + 1, short[chosen[starts]], own


class _Memory:
    """Remembers where some passages were first met, by their hashes."""

    def __init__(self, places: int) -> None:
        self.own = np.zeros(places, np.uint64)
        self.where = np.zeros((places, 3), np.int64)

    def seen_before(self, own: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Which passages are surely known from an earlier place (doc_id, text_key, start)."""
        place = (own % np.uint64(len(self.own))).astype(np.int64)
        same = self.own[place] == own
        known = self.where[place]
        behind = _before(known, where) & same
        # New ones are remembered, and those that stand before the known place.
        # Written backwards, so that the first one in the block stays.
        fresh = np.flatnonzero(~behind & (~same | _before(where, known)))[::-1]
        self.own[place[fresh]], self.where[place[fresh]] = own[fresh], where[fresh]
        return behind | ((self.own[place] == own) & _before(self.where[place], where))


def _before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a[:, 2] < b[:, 2]
    for column in (1, 0):
        out = np.where(a[:, column] == b[:, column], out, a[:, column] < b[:, column])
    return out


class SuffixAutomaton:
    """Recognises every run of words of the passages added to it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, onward: dict[bytes, int]) -> int:
        self.next.append(onward)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, onward: int) -> int:
        """The state for the shorter runs that ``onward`` holds as well, reached from ``state``."""
        if self.length[onward] == self.length[state] + 1:
            return onward
        copy = self._state(self.length[state] + 1, self.link[onward], dict(self.next[onward]))
        self.link[onward] = copy
        while state >= 0 and self.next[state].get(word) == onward:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For every word, how many of the words up to it stand together in a passage."""
        state = size = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            found.append(size)
        return found


PLACE = "doc_id long, text_key int, start int, windows int"


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows with about BLOCK_BYTES of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.cumsum(sizes) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    return zip(cuts, cuts[1:])


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    arrays = [pa.array(c, types[kind]) if isinstance(c, list) else pa.array(c).cast(types[kind]) for c, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _scan(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """All passages with their place, anchor and hash, and whether this task knows them from an earlier place."""
    schema = PLACE + ", anchor long, own long, seen boolean"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Memory(REMEMBERED)
        for batch in batches:
            ids = pc.fill_null(batch.column(0), np.iinfo(np.int64).min).to_numpy()
            keys = batch.column(1).to_numpy()
            for a, b in _blocks(batch.column(2)):
                text, start, windows, short, own = passages(batch.column(2)[a:b], window, anchor)
                text = text + a
                where = np.column_stack([ids[text], keys[text], start])
                seen = memory.seen_before(own, where)
                # Those already known go anywhere: nothing has to meet them.
                short = np.where(seen, _mixed(own + where[:, 0].view(np.uint64)), short)
                places = batch.column(0).take(pa.array(text)), keys[text], start, windows
                yield _batch(schema, *places, short.view(np.int64), own.view(np.int64), seen)

    return docs.mapInArrow(scan, schema)


def _candidates(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Passages that are known from an earlier place, or share their anchor with different ones."""
    place = "doc_id", "text_key", "start"
    equal = Window.partitionBy("anchor", "own").orderBy(*place)
    found = _scan(docs, window, anchor).repartition("anchor").withColumn("nth", F.rank().over(equal))
    found = found.withColumn("different", F.count_if(F.col("nth") == 1).over(Window.partitionBy("anchor")))
    known = F.col("seen") | (F.col("nth") > 1)
    return found.where(known | (F.col("different") > 1)).select(
        *place, "windows", "anchor", known.alias("known"), (F.col("different") > SHARD_PASSAGES).alias("crowded")
    )


def _reference_shards(docs: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """The words of the passages that have to be compared, with the number of their shard."""
    schema = "shard long, doc_id long, text_key int, start int, words binary"
    wanted = candidates.where("NOT known").groupBy("doc_id", "text_key")
    wanted = wanted.agg(F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_key, text, places in zip(*(column for column in batch.columns)):
                words = text.cast(pa.binary()).as_py().split()
                rows = []
                for at in places.as_py():
                    start, stop = at["start"], at["start"] + at["windows"]
                    if at["crowded"]:
                        runs = [(i, b" ".join(words[i : i + window])) for i in range(start, stop)]
                        rows += [(np.uint64(xxhash.xxh64_intdigest(run)).view(np.int64), i, run) for i, run in runs]
                    else:
                        rows.append((at["anchor"], start, b" ".join(words[start : stop + window - 1])))
                shards, starts, runs = (list(column) for column in zip(*rows))
                yield _batch(schema, shards, [doc_id.as_py()] * len(rows), [text_key.as_py()] * len(rows), starts, runs)

    return _with_texts(docs, wanted, "inner").select("doc_id", "text_key", "text", "wanted").mapInArrow(cut, schema)


def _with_texts(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Documents joined with what was found in them.  Both grow with the corpus, so neither goes to all tasks."""
    places = places.withColumnsRenamed({"doc_id": "place_id", "text_key": "place_key"})
    same = F.col("doc_id").eqNullSafe(F.col("place_id")) & (F.col("text_key") == F.col("place_key"))
    return docs.join(places.hint("merge"), same, how)


def _repeats_in_shards(shards: DataFrame, window: int) -> DataFrame:
    """Windows that a shard's earlier passages have as well."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = place = None
        for batch in batches:
            found = []
            for *new_place, run in zip(*(column.to_pylist() for column in batch.columns)):
                if new_place == place:
                    continue
                if new_place[0] != shard:
                    automaton, waiting = SuffixAutomaton(), None
                place, shard, words = new_place, new_place[0], run.split(b" ")
                if waiting:
                    automaton.add(waiting)
                sizes = automaton.matches(words)[window - 1 :]
                known = [i for i, size in enumerate(sizes) if size >= window]
                found += [(*place[1:3], place[3] + i, 1) for i in known]
                # Added only once another passage comes, and if it has anything new.
                waiting = words if len(known) < len(sizes) else None
            yield _batch(PLACE, *([list(c) for c in zip(*found)] or [[]] * 4))

    laid = shards.repartition("shard").sortWithinPartitions("shard", "doc_id", "text_key", "start")
    return laid.mapInArrow(compare, PLACE)


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, n_words, n_removed and ``text``, the words left, joined by single spaces.

    A word is removed if a window of ``window`` words over it also starts earlier: in a
    document with a smaller doc_id, or earlier in its own.  All windows are judged on the
    whole input.  Null ids count as the smallest; different texts of one doc_id are
    ordered by a hash, and equal rows keep the same words.  Texts that are null, empty or
    shorter than a window lose nothing; an empty table gives none.
    """
    ship_code(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), F.hash(text).alias("text_key"), text.alias("text"))
    candidates = staged(_candidates(docs, window, anchor), "passages")
    compared = _repeats_in_shards(_reference_shards(docs, candidates, window), window)
    known = candidates.where("known").select("doc_id", "text_key", "start", "windows")
    repeats = known.union(compared).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
    schema = "doc_id long, n_words long, n_removed long, text string"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, left = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = text.cast(pa.binary()).as_py().split()
                gone = np.zeros(len(words), bool)
                if places.is_valid:
                    starts, windows = places.values.flatten()
                    for start, more in zip(starts.to_pylist(), windows.to_pylist()):
                        gone[start : start + more + window - 1] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                left.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            yield _batch(schema, batch.column(0), counts, removed, pa.array(left, pa.binary()))

    return _with_texts(docs, repeats, "left").select("doc_id", "text", "repeats").mapInArrow(remove, schema)
