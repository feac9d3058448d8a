"""Word statistics over the message stream's records, as batch jobs.

A record is identified by ``(topic, part, pos)``; a record delivered twice counts
once.  Its words are its value split on single spaces with trailing empty
tokens dropped (see :func:`logloom.functions.text.tokens`); case, punctuation,
tabs and line breaks stay inside tokens, and the empty token counts as a word.

Word counts are aggregated partially on the map side, so the word that makes up
a tenth of all words costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import tokens
from logloom.operators.ranking import top_n

RECORD_KEY = ["topic", "part", "pos"]
# HyperLogLog relative standard error for distinct words (4 sigma inside 2 %).
DISTINCT_WORDS_RSD = 0.005
HEAVY_SHARE = 0.01
HEAVY_ERROR_SHARE = 0.001
# Counters of the frequent-items sketch for one unit of allowed error.
COUNTERS = 10


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record key; redelivered copies dropped."""
    return records.dropDuplicates(RECORD_KEY)


def tokenize_records(records: DataFrame) -> DataFrame:
    """One row per token of every distinct record, with its 0-based position."""
    return distinct_records(records).select(
        *RECORD_KEY, F.posexplode(tokens("value")).alias("idx", "word")
    ).select(*RECORD_KEY, F.col("idx").cast("int").alias("idx"), "word")


def words(records: DataFrame, *extra: str) -> DataFrame:
    """The words of every distinct record, one row each (plus ``extra`` columns)."""
    return distinct_records(records).select(*extra, F.explode(tokens("value")).alias("word"))


def word_counts(records: DataFrame) -> DataFrame:
    return words(records).groupBy("word").agg(F.count(F.lit(1)).alias("cnts"))


def top_words(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word, with their place."""
    return top_n(word_counts(records), [F.col("cnts").desc(), F.col("word")], n).select("pos", "word", "cnts")


def word_counts_per_partition(records: DataFrame) -> DataFrame:
    """Per source partition: records, words, and records with no real word."""
    toks = tokens("value")
    empty = (F.size(toks) == 0) | ((F.size(toks) == 1) & (F.get(toks, 0) == F.lit("")))
    return distinct_records(records).groupBy("part").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.size(toks)).cast("long").alias("words"),
        F.count(F.when(empty, 1)).alias("empty_records"),
    )


def daily_word_counts(records: DataFrame) -> DataFrame:
    """Words per calendar day of the producer timestamp (no time-zone shift)."""
    dated = distinct_records(records).select(
        F.date_format("ts", "yyyy-MM-dd").alias("day"), F.explode(tokens("value")).alias("word")
    )
    return dated.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnts"))


def approx_distinct_words(records: DataFrame, rsd: float = DISTINCT_WORDS_RSD) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    return words(records).agg(F.approx_count_distinct("word", rsd).cast("long").alias("approx_words"))


def approx_top_words(records: DataFrame, share: float = HEAVY_SHARE, error_share: float = HEAVY_ERROR_SHARE) -> DataFrame:
    """Words making up at least ``share`` of all words, with estimated counts.

    Spark's frequent-items sketch keeps so many counters that an estimate is off by far
    less than ``error_share`` of all words.  Words between ``share - error_share`` and
    ``share`` may be among the result, rarer ones never are.
    """
    most = int(1 / (share - error_share)) + 1
    sketch = F.expr(f"approx_top_k(word, {most}, {int(COUNTERS / error_share)})")
    found = words(records).agg(sketch.alias("top"), F.count(F.lit(1)).alias("n_words")).select("n_words", F.inline("top"))
    heavy = F.col("count") >= (share - error_share / 2) * F.col("n_words")
    return found.where(heavy).select(F.col("item").alias("word"), F.col("count").alias("est_cnts"))
