"""From raw documents to the encoded training mixture, in five stages.

Each stage takes (spark, docs, input_folder), works on all documents that the stage
before it left, and returns them with the columns of ``docs``; the last one adds
``pieces``.  ``run`` writes the result of every stage to shared storage, so that a
stage is never computed twice and lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.line_quality import keep_good_texts
from logloom.llm.mixing import mixed_texts
from logloom.llm.personal_data import without_personal_data
from logloom.llm.piece_encoding import encode_texts
from logloom.llm.queries import tokenizer_file
from logloom.llm.simhash import keep_one_of_each
from logloom.llm.storage import staged
from logloom.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Good documents, without the lines that their host repeats everywhere."""
    return keep_good_texts(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data replaced by its kind."""
    return without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed to their target weights, in training order."""
    return mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every text."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("personal data", redact),
    ("source mixture", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
