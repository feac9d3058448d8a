"""Licence statements in texts, by the Dice coefficient over word bigrams.

Passages that start and end at any word are compared with licence texts.  As the
coefficient can reach its limit only for texts of similar size, a licence text
meets only passages within its size bounds; and only texts that have enough of its
bigrams are searched for passages.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import lru_cache
from heapq import heapify, heappop, heappush
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.licence_texts import LICENCE_TEXTS
from logloom.llm.storage import ship_code

MIN_DICE = 0.8
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def bigrams(text: str) -> list[tuple[str, str]]:
    """Neighbouring words of a text without regard to case and punctuation."""
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class LicenceIndex:
    """Licence texts prepared for a least coefficient."""

    def __init__(self, texts: Mapping[str, Sequence[str]], min_dice: float):
        self.min_dice = min_dice
        self.templates = [(name, frozenset(bigrams(t))) for name, ts in texts.items() for t in ts]
        # In whole numbers, as a rounded quotient would shut out passages that just reach the limit.
        share = Fraction(str(min_dice))
        reach = (2 - share) / share
        self.bounds = [(ceil(len(t) / reach), floor(len(t) * reach)) for _, t in self.templates]
        # With repeats, a passage may be longer than its licence text by the same factor.
        self.most = [floor(len(bigrams(t)) * reach) for ts in texts.values() for t in ts]
        self.holders = defaultdict(list)
        # A match shares at least the lower bound of a template's bigrams, so it holds one of any larger rest.
        self.needed: set[str] = set()
        for no, (_, template) in enumerate(self.templates):
            for pair in template:
                self.holders[pair].append(no)
            spare = len(template) - self.bounds[no][0] + 1
            self.needed.update(second for _, second in sorted(template, key=lambda b: (-len(b[1]), b))[:spare])

    def best(self, grams: set) -> tuple[float, str] | None:
        """The licence text most like a passage, among those of similar size."""
        found = None
        for (name, template), (low, high) in zip(self.templates, self.bounds):
            if low <= len(grams) <= high:
                dice = 2 * len(grams & template) / (len(grams) + len(template))
                if dice >= self.min_dice and (found is None or dice > found[0]):
                    found = dice, name
        return found

    def matches(self, text: str | None) -> list[dict]:
        """The passages that state a licence, none overlapping, in order.

        A passage starts and ends at any word.  Of overlapping ones that counts which has
        most bigrams in common with a licence text, less those in which they differ.
        """
        if not text or self.needed.isdisjoint(words := _WORD.findall(text.lower())):
            return []
        shared = Counter(no for pair in self.holders.keys() & set(zip(words, words[1:])) for no in self.holders[pair])
        near = [no for no, n in shared.items() if n >= max(1, self.bounds[no][0])]
        if not near:
            return []
        places = [(m.start(), m.end(), m.group().lower()) for m in _WORD.finditer(text)]
        grams = [(a[2], b[2]) for a, b in zip(places, places[1:])]
        seen: dict = {}
        before = np.empty(len(grams), np.int64)  # where each bigram stood last
        for i, pair in enumerate(grams):
            before[i] = seen.get(pair, -1)
            seen[pair] = i
        hits = {no: np.fromiter((pair in self.templates[no][1] for pair in grams), bool, len(grams)) for no in near}
        # Best first: a start waits with the most that it could reach, then with what it reaches.
        waiting: list[tuple] = []
        for no in near:
            size, start = len(self.templates[no][1]), np.flatnonzero(hits[no])
            upto = np.r_[0, np.cumsum(hits[no])]
            common = np.minimum(upto[np.minimum(start + self.most[no], len(grams))] - upto[start], size)
            able = common >= self.bounds[no][0]
            waiting += [(size - 2 * c, i, no, -1, 0.0) for c, i in zip(common[able].tolist(), start[able].tolist())]
        heapify(waiting)
        taken: list[tuple[int, int]] = []  # first and last words, in order
        found = []
        while waiting:
            _, first, no, last, dice = heappop(waiting)
            at = bisect_right(taken, (first, len(places)))
            if at and taken[at - 1][1] >= first:
                continue
            end = taken[at][0] if at < len(taken) else len(places)
            if 0 <= last < end:
                insort(taken, (first, last))
                dice, name = self.best(set(grams[first:last])) or (dice, self.templates[no][0])
                found.append({"licence": name, "start": places[first][0], "end": places[last][1], "dice": dice})
                continue
            some = slice(first, min(first + self.most[no], end - 1))
            new = before[some] < first
            sizes, common = np.cumsum(new), np.cumsum(new & hits[no][some])
            size = len(self.templates[no][1])
            coefficients = 2 * common / (sizes + size)
            if len(coefficients) and coefficients[k := int(coefficients.argmax())] >= self.min_dice:
                differing = int(sizes[k] + size - 2 * common[k])
                heappush(waiting, (differing - int(common[k]), first, no, first + k + 1, float(coefficients[k])))
        return sorted(found, key=lambda f: f["start"])


@lru_cache(maxsize=4)
def _default_index(min_dice: float) -> LicenceIndex:
    return LicenceIndex(LICENCE_TEXTS, min_dice)


def licence_statements(
    docs: DataFrame, texts: Mapping[str, Sequence[str]] | None = None, min_dice: float = MIN_DICE
) -> DataFrame:
    """One row for each passage of a document that states a licence.

    Returns doc_id, licence, start and end (code points) and dice.  ``texts`` maps
    licence names to their texts; by default the common open licences.  Of equally
    like licences the first is named.  Null and empty texts state none; repeated
    rows give repeated results.
    """
    ship_code(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex(texts, min_dice) if texts is not None else _default_index(min_dice)
        for batch in batches:
            found = [
                (doc, m["licence"], m["start"], m["end"], m["dice"])
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for m in index.matches(text)
            ]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "licence", "start", "end", "dice"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(search, "doc_id long, licence string, start int, end int, dice double")
