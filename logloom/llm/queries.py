"""The corpus operators over an input folder: ``query(spark, input_folder) -> DataFrame``.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import licences, line_quality, metric_tree, mixing, passage_automata, personal_data, piece_encoding
from logloom.llm import resharding, simhash, whitening
from logloom.llm import training_order as ordering
from logloom.llm.storage import staged
from logloom.session import fresh_dir, full_address
from logloom.sources.tables import read_table

ORDER_KEY = 20250301
SHARDS = 24
QUERY_EVERY = 100


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in their slots of the training order.

    They are written as shards to shared storage, and returned as they stand there.
    """
    ordered, packing = ordering.training_order(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), ORDER_KEY)
    shards = full_address(spark, fresh_dir(spark, "training-shards"))
    return ordering.read_shards(staged(ordering.write_shards(ordered, packing, shards), "shard-index"), shards)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    encoded = piece_encoding.encode_texts(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "pieces.ids", "pieces.exact")


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return line_quality.quality_report(_documents(spark, folder))


def inner_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return metric_tree.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.personal_data(_documents(spark, folder)).drop("text_key", "found")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of documents that state a licence."""
    return licences.licence_statements(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents moved from their present files to 24 shards of equal bytes.

    Sizes and checksums are taken from the rows as they lie in the shards.
    """
    moved = resharding.reshard(_documents(spark, folder).select("doc_id", "text"), SHARDS)
    return moved.select(
        "doc_id",
        resharding.byte_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mixture of all sources at their target weights takes from every document."""
    return mixing.mixture_report(_documents(spark, folder)).drop("finish")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight leading components, each scaled to variance one."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in an earlier passage, and the digest of the others."""
    left = passage_automata.without_repeated_passages(_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
