"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oversampling margin, so that the limit rather than the hash pre-filter sets the sample size.
_OVERSAMPLE_ROWS = 100


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``key`` hashes, ordered by hash.

    With a limit alone, every task would send ``max_rows`` rows to a single task. Pre-filtering by
    hash keeps the number of rows sent close to the sample size, regardless of the task count.
    """
    fraction = (2 * max_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    candidates = df.filter(F.xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(F.xxhash64(key), *df.columns).limit(max_rows)
