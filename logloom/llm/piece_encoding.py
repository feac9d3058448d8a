"""SentencePiece encoding and decoding of a text column."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.piece_transducer import PieceTransducer
from logloom.llm.storage import ship_code
from logloom.llm.word_memo import WordMemo


@lru_cache(maxsize=2)
def _compiled(model: bytes) -> tuple[PieceTransducer, WordMemo]:
    """The transducer and its memo, kept while a worker lives."""
    transducer = PieceTransducer(model)
    return transducer, WordMemo(transducer.encode, transducer.parted)


def encode_column(texts: pa.Array, model: bytes) -> pa.Array:
    transducer, memo = _compiled(model)
    parts, ends, exact = [], [0], []
    for text in texts.to_pylist():
        ids = memo.text_ids(transducer.lead + text) if text else b""
        parts.append(ids)
        ends.append(ends[-1] + len(ids) // 4)
        exact.append(text is not None and transducer.decode(np.frombuffer(ids, "<i4").tolist()) == text)

    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))
    return pa.StructArray.from_arrays([ids, pa.array(exact)], ["ids", "exact"], mask=texts.is_null())


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``pieces``: the ids of every text, and whether they spell the text exactly.

    ``model_file`` is a SentencePiece model that merges pairs and falls back to
    bytes.  ``pieces`` is a struct of ``ids`` (the same ids that the model's own
    library gives) and ``exact``, which is false only for texts that hold the
    space mark U+2581 itself.  A null text gives null, an empty one no ids.  Other
    columns, repeated rows and row order are left alone; an older column
    ``pieces`` is replaced.
    """
    ship_code(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_column(texts, model.value)

    return docs.withColumn("pieces", encode(F.col(text)))


def decode_ids(ids: Column, docs: DataFrame, model_file: str) -> Column:
    """A column with the texts that the id lists in ``ids`` spell; null stays null."""
    ship_code(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        transducer, _ = _compiled(model.value)
        return pa.array([None if x is None else transducer.decode(x) for x in lists.to_pylist()], pa.string())

    return decode(ids)
