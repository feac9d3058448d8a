"""Whitened principal components of embeddings, found without forming their covariance.

The components are the leading eigenvectors of the covariance, searched for by
Jacobi-Davidson.  That search only asks for products of the covariance with a few
vectors.  Each product is one pass over the stored rows: a task centres its rows,
multiplies them with the vectors and back, and only a few numbers for each dimension
are added up and returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.eigenpairs import EPS, leading_eigenpairs
from logloom.llm.metric_tree import whole_numbers
from logloom.llm.storage import ship_code, staged

COMPONENTS = 8
# Added to every whole number, so that all are positive.
OFFSET = 100_000


@dataclass
class Components:
    """What whitening needs: all of it grows with the width of the vectors, not with their number."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch as whole numbers; short ones are filled up with zeros before the offset."""
    column = batch.column(batch.num_columns - 1)
    flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
    if len(flat) == width * len(column):
        if (np.diff(np.r_[0, ends]) == width).all():
            return flat.reshape(-1, width)
    out = np.full((len(column), width), OFFSET, np.int64)
    for row, end, size in zip(out, ends, np.diff(np.r_[0, ends])):
        row[:size] = flat[end - size : end]
    return out


def _totals(rows: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``measure``, which turns a block of rows into a few numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_rows(batch, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "amount"])

    sums = rows.select("x").mapInArrow(add, f"place long, amount {kind}").groupBy("place").agg(F.sum("amount"))
    return np.array([amount for _, amount in sorted(tuple(r) for r in sums.collect())])


def principal_components(rows: DataFrame, width: int, components: int = COMPONENTS) -> Components:
    """The leading components of the whole numbers in column ``x`` of ``rows``, at least one row."""
    count = rows.count()
    sums = _totals(rows, width, lambda x: x.sum(0), "long")
    mean = sums / count
    trace = float(_totals(rows, width, lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0]) / count

    def product(vectors: np.ndarray) -> np.ndarray:
        def both_ways(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ vectors)).ravel()

        return _totals(rows, width, both_ways, "double").reshape(vectors.shape) / count

    values, vectors = leading_eigenpairs(product, width, components)
    spread = values > width * EPS * max(values[0], 1)
    values, vectors = values[spread], vectors[:, spread]
    error = 0.0
    if len(values):
        scaled = vectors / np.sqrt(values)
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return Components(count, sums, values, vectors, trace, error)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the leading components, scaled to variance one.

    Returns vec_id, component (from 1), n (vectors in the fit), deviation (a decimal:
    the exact squared distance from the mean, times n squared), whitened, explained
    (the component's share of the variance) and identity_error (how far the covariance
    of the whitened vectors is from the identity).

    A component c becomes floor(1024 * c) + 100000 first.  Vectors that are null or hold
    null or non-finite components are left out; short ones are filled up with zeros.
    Repeated rows count each time and return each time.  There are at most as many
    components as dimensions with any variance: equal vectors, or a single one, have
    none and so return no rows, as does an empty table.
    """
    spark = embeddings.sparkSession
    ship_code(spark)
    kept = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("v")).where("v IS NOT NULL")
    rows = staged(kept.select("vec_id", F.transform("v", lambda x: x + OFFSET).alias("x")), "whole-vectors")
    schema = (
        f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    fit = principal_components(rows, width, components)
    found = len(fit.values)
    scaled = fit.vectors / np.sqrt(fit.values)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (batch.num_rows and found):
                continue
            x = _rows(batch, width)
            exact = ((fit.count * x - fit.sums).astype(object) ** 2).sum(1)
            each = np.repeat(np.arange(len(x)), found)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fit.count)),
                pa.array(exact.tolist(), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(((x - fit.sums / fit.count) @ scaled).ravel()),
                pa.array(np.tile(fit.values / fit.trace, len(x))),
                pa.array(np.full(len(each), fit.identity_error)),
            ]
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(place, schema)
