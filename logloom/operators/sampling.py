"""Seeded random sampling.

``DataFrame.sample`` draws each row independently (Bernoulli) inside its task, so
sampling costs one pass with no shuffle.  The same seed returns the same rows
only for the same partitioning of the input, since each task seeds its own
generator from the seed and its partition index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep every row independently with probability ``fraction``, without replacement."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
