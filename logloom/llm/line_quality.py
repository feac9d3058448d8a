"""Document quality: measures of each text, and lines that a host repeats everywhere.

A line that stands in many documents of one host is navigation, a notice or an
advertisement.  Such lines are found by counting, over the whole corpus, how many
different texts of a host hold each normalised line.  They are cut from the texts,
and a document that loses most of itself is rejected.

Near copies of one text share their lines too, but also nearly all the rest.  So a line
counts only if the texts that hold it have enough of their own beside it.  Short lines, such as headings,
stand in many good texts; they are cut only where most texts of a host have them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import staged

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Words of the runs by which near copies of a line are told.
MARK_WORDS = 5


@dataclass(frozen=True)
class QualityLimits:
    """When a text fails on its own, and when a line is too common in its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    line_texts: int = 20  # a common line stands in at least so many different texts of its host,
    line_share: float = 0.1  # and in more than this share of them,
    line_limit: int = 40  # or in so many, however large the host is;
    short_words: int = 5  # a line with fewer words
    short_share: float = 0.5  # has to stand in more than this share
    own_share: float = 1 / 9  # what two texts have of their own at a similarity of 0.8
    max_cut_share: float = 0.5  # a document losing more of its characters is rejected


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def placed_windows(hashes: Column) -> Column:
    """Hashes of three-word windows with their places, sorted by hash; none if all differ."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed).otherwise(F.array())


def repeated_places(name: str) -> Column:
    """Places of windows that occur at least twice, in order.

    ``name`` is a column made by ``placed_windows``: equal windows are neighbours there.
    It must be a column of its own, as a lambda would compute an expression again
    for every element.
    """
    hash_at = lambda j: F.get(F.col(name), j)["h"]
    repeated = F.filter(name, lambda x, j: (hash_at(j - 1) == x["h"]) | (hash_at(j + 1) == x["h"]))
    return F.sort_array(F.transform(repeated, lambda x: x["i"]))


def covered_words(places: Column) -> Column:
    """How many words the three-word windows at ``places`` cover together."""
    return F.aggregate(
        places,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered")),
        lambda state, i: F.struct(
            i.alias("last"), (state["covered"] + F.least(F.lit(3), i - state["last"])).alias("covered")
        ),
        lambda state: state["covered"],
    )


def text_measures(docs: DataFrame, limits: QualityLimits, *carried: Column | str) -> DataFrame:
    """The columns ``carried`` along, and the measures of each text on its own."""
    carried = [F.struct(*carried).alias("carried")]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    window = lambda word, i: F.xxhash64(word, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2))
    count = lambda c: c.cast("long")
    return (
        docs.select(*carried, "text", words_of(F.col("text")).alias("words"), lines.alias("lines"))
        .select(
            "carried",
            count(F.size("words")).alias("n_words"),
            count(F.length(F.concat_ws("", "words"))).alias("word_chars"),
            count(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"),
            count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
        )
        .withColumn("windows", placed_windows(F.col("windows")))
        .withColumn("n_repeat_words", count(covered_words(repeated_places("windows"))))
        .drop("windows")
        .withColumn(
            "base_failed",
            (F.col("n_words") < limits.min_words)
            | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")),
        )
    )


def text_key() -> Column:
    """Tells different texts of all hosts apart."""
    return F.xxhash64("source", "text")


def line_key(source: Column, line: Column) -> Column:
    """Hash of a host's line without regard to case and spacing; null for a line without letters or digits."""
    plain = F.trim(F.regexp_replace(F.lower(line), SEPARATORS, " "))
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), F.xxhash64(source, plain))


def host_lines(docs: DataFrame) -> DataFrame:
    """source, text_key, ``line`` (its key), chars, words and ``mark`` of every line with letters or digits.

    Copies of one text count once.  ``mark`` is the least hash of the line's runs of five
    words, on which near copies of a line mostly agree.
    """
    lines = docs.select("source", text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "raw"))
    key = line_key(F.col("source"), F.col("raw"))
    lines = lines.select(
        "source", "text_key", "place", key.alias("line"), F.length("raw").alias("chars"), words_of(F.col("raw")).alias("words")
    )
    later = lambda i: [F.get(F.col("words"), i + n) for n in range(1, MARK_WORDS)]
    runs = F.slice(F.transform("words", lambda word, i: F.xxhash64("source", word, *later(i))), 1, F.greatest(F.size("words") - MARK_WORDS + 1, F.lit(1)))
    return lines.where(F.col("line").isNotNull()).withColumn("mark", F.array_min(runs)).withColumn("words", F.size("words")).distinct()


def common_lines(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """For each text with common lines: ``cut_key``, their characters and their keys as ``common``."""
    lines = staged(host_lines(docs), "lines")
    # A line's key tells its host and its words, so these need not travel with every line that is counted.
    often = lines.groupBy(F.col("line").alias("often")).agg(F.countDistinct("text_key").alias("holders"))
    often = staged(often.where(F.col("holders") >= limits.line_texts), "frequent-lines")
    known = lines.groupBy(F.col("mark").alias("known")).agg(F.countDistinct("text_key").alias("texts"))
    known = staged(known.where(F.col("texts") >= limits.line_texts).select("known"), "frequent-marks")
    # What a text has of its own: lines that few others have in this or nearly this form.
    texts = (
        lines.join(known, F.col("mark") == F.col("known"), "left")
        .join(often.select("often"), F.col("line") == F.col("often"), "left")
        .groupBy("source", "text_key")
        .agg(
            (F.sum(F.when(F.col("known").isNull(), F.col("chars")).otherwise(0)) / F.sum("chars")).alias("own"),
            F.collect_list(F.when(F.col("often").isNotNull(), F.struct("line", "chars", "words"))).alias("shared"),
        )
    )
    texts = staged(texts.where(F.size("shared") > 0), "texts-with-frequent-lines")
    different = F.array_distinct(F.arrays_zip("shared.line", "shared.words"))
    around = texts.select("source", "own", F.inline(different).alias("line", "words")).groupBy("source", "line", "words").agg(F.avg("own").alias("own"))
    hosts = docs.groupBy(F.col("source").alias("host")).agg(F.countDistinct(text_key()).alias("texts"))
    common = often.join(around, F.col("often") == F.col("line")).join(hosts, F.col("source").eqNullSafe(F.col("host")))
    holders, texts_of_host = F.col("holders"), F.col("texts")
    everywhere = F.when(F.col("words") < limits.short_words, holders > limits.short_share * texts_of_host).otherwise(
        (holders > limits.line_share * texts_of_host) | (holders >= limits.line_limit)
    )
    common = common.where(everywhere & (F.col("own") >= limits.own_share))
    common = staged(common.select(F.col("often").alias("cut")), "common-lines")
    cuts = texts.select("text_key", F.inline("shared")).join(common, F.col("line") == F.col("cut"))
    cuts = cuts.groupBy(F.col("text_key").alias("cut_key")).agg(F.sum("chars").alias("cut_chars"), F.collect_set("line").alias("common"))
    return staged(cuts, "cuts")


def _with_cuts(judged: DataFrame, docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """Join ``judged`` (text_key, word_chars, base_failed) with the common lines of its texts.

    Adds ``common``, cut_chars and ``kept``.  A text that fails on its own may lose less
    than nothing.  So one comparison of both sides of the join decides; a filter on
    the left side alone would be moved below the measures and compute them again
    within their own lambdas.
    """
    joined = judged.join(common_lines(docs, limits), F.col("text_key") == F.col("cut_key"), "left")
    cut_chars = F.coalesce("cut_chars", F.lit(0).cast("long"))
    allowed = F.when(F.col("base_failed"), -1.0).otherwise(limits.max_cut_share * F.greatest("word_chars", F.lit(1)))
    return joined.withColumns({"cut_chars": cut_chars, "kept": cut_chars <= allowed})


def quality_report(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document: its measures, ``cut_chars`` and whether it is ``kept``.

    A null or empty text has no words and fails; a null source is a host of its
    own; repeated rows are judged alike; an empty table gives no rows.
    """
    measures = text_measures(docs, limits, "doc_id", text_key().alias("text_key"))
    names = [c for c in measures.columns if c != "carried"]
    judged = _with_cuts(measures.select("carried.*", *names), docs, limits)
    return judged.select("doc_id", *names, "kept", "cut_chars")


def keep_good_texts(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, without their common lines; all columns stay as they are."""
    measures = text_measures(docs, limits, F.struct("*").alias("row"), text_key().alias("text_key"))
    kept = _with_cuts(measures.select("carried.*", "word_chars", "base_failed"), docs, limits).where("kept")
    text = F.col("row.text")
    is_common = lambda line: F.coalesce(F.array_contains("common", line_key(F.col("row.source"), line)), F.lit(False))
    remaining = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~is_common(line)), "\n")
    cleaned = F.when(F.col("cut_chars") > 0, remaining).otherwise(text)
    return kept.select(*(cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
