"""Named functions over small shared tables, callable from the DataFrame API and SQL.

The range join in :mod:`logloom.operators.range_join` is the scalable way to
label points.  Some users want a *function* instead, callable by name from SQL
text (``SELECT ip2Province(ip_num) ...``).  :func:`register_range_lookup` builds
one: the disjoint ranges are sorted, shipped once to every executor as a
broadcast variable, and looked up with a vectorised binary search inside an
Arrow-batched pandas UDF.  The broadcast is refused when the range table is
larger than ``max_ranges``.

UDF bodies are closures that only use numpy and pandas, so Python workers do not
need this package on their path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logloom.operators.range_join import assert_disjoint, valid_ranges

DEFAULT_MAX_RANGES = 5_000_000


def register_range_lookup(
    spark: SparkSession,
    ranges: DataFrame,
    start: str,
    end: str,
    label: str,
    name: str,
    default: str | None,
    max_ranges: int = DEFAULT_MAX_RANGES,
):
    """Register ``name(point) -> label`` over disjoint inclusive ranges; return the UDF."""
    dim = valid_ranges(ranges, start, end).select(start, end, label).distinct()
    if dim.count() > max_ranges:
        raise ValueError(f"more than {max_ranges} ranges: use the range join instead of a broadcast function")
    assert_disjoint(dim, start, end, label)
    pdf = dim.orderBy(start).toPandas()
    import numpy as np

    payload = (
        pdf[start].to_numpy(dtype=np.int64),
        pdf[end].to_numpy(dtype=np.int64),
        pdf[label].to_numpy(dtype=object),
    )
    shared = spark.sparkContext.broadcast(payload)

    def lookup(points):
        import numpy as np
        import pandas as pd

        starts, ends, labels = shared.value
        missing = points.isna().to_numpy()
        vals = points.fillna(0).astype("int64").to_numpy()
        idx = np.searchsorted(starts, vals, side="right") - 1
        safe = np.clip(idx, 0, max(len(starts) - 1, 0))
        if len(starts):
            hit = (idx >= 0) & (vals <= ends[safe]) & ~missing
            out = np.where(hit, labels[safe], default)
        else:
            out = np.full(len(vals), default, dtype=object)
        out = pd.Series(out, index=points.index, dtype=object)
        out[missing] = None
        return out

    fn = F.pandas_udf(lookup, StringType())
    spark.udf.register(name, fn)
    return fn
