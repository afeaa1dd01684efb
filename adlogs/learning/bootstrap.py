"""Confidence intervals for cost per click using the Poisson bootstrap.

Instead of sampling n of a campaign's n rows, each resample gives every row a Poisson(1) weight.
A campaign's rows therefore need not share a partition: tasks compute partial sums, which are then
aggregated. A group of k identical rows gets a single Poisson(k) weight.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.joins import broadcast_if_small
from adlogs.sources.cleaned import read_cleaned_export

# Campaigns are salted into buckets of about this many rows to spread large ones across tasks.
ROWS_PER_PARTITION = 2000

_PARTIAL_SUMS_SCHEMA = "campaign_id bigint, clicks array<double>, spent array<double>"


def compute_cost_intervals(
    cleaned_df: DataFrame, num_resamples: int = 200, min_rows: int = 30, seed: int = 0
) -> DataFrame:
    """Compute each campaign's cost per click and its 95% confidence bounds, ``low`` and ``high``.

    Weights are seeded by a hash of each row's values, so reruns and task retries are deterministic.
    """
    df = cleaned_df.filter("xyz_campaign_id IS NOT NULL AND clicks > 0").selectExpr(
        "xyz_campaign_id AS campaign_id", "clicks", "spent"
    )
    observed_df = df.groupBy("campaign_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("sum(spent) / sum(clicks) AS cost_per_click"),
        F.expr("min(spent / clicks) AS cheapest"),
        F.expr("max(spent / clicks) AS dearest"),
    )
    campaigns_df = broadcast_if_small(
        observed_df.filter(F.col("row_count") >= min_rows)
    )
    partial_sums_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .join(campaigns_df.select("campaign_id", "row_count"), "campaign_id")
        .withColumn("seed", F.xxhash64(F.lit(seed), *df.columns))
        .repartition(
            "campaign_id", F.expr(f"pmod(seed, row_count DIV {ROWS_PER_PARTITION} + 1)")
        )
        .sortWithinPartitions("campaign_id", "seed")
        .mapInArrow(_make_resampler(num_resamples), _PARTIAL_SUMS_SCHEMA)
    )
    costs = "array_compact(zip_with(spent, clicks, (paid, clicked) -> try_divide(paid, clicked)))"
    bounds_df = (
        partial_sums_df.groupBy("campaign_id")
        .agg(_array_sum("clicks"), _array_sum("spent"))
        .withColumn("costs", F.sort_array(F.expr(costs)))
        .select(
            "campaign_id", _quantile(0.025).alias("low"), _quantile(0.975).alias("high")
        )
    )
    return bounds_df.join(campaigns_df, "campaign_id").selectExpr(
        "campaign_id",
        "row_count",
        "cost_per_click",
        *[
            f"least(greatest({bound}, cheapest), dearest) AS {bound}"
            for bound in ("low", "high")
        ],
    )


def bootstrap_cost_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return a 95% confidence interval for each campaign's cost per click in the latest export.

    The intervals help distinguish real cost differences from sampling noise. Campaigns with too
    few rows are excluded.
    """
    return compute_cost_intervals(read_cleaned_export(spark, source, drop_empty=False))


def _array_sum(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(column))).alias(column)


def _quantile(probability: float) -> Column:
    """Return a quantile of the sorted ``costs`` array using linear interpolation."""
    pos = (F.size("costs") - 1) * probability
    lower, upper = (
        F.get("costs", index.cast("int")) for index in (F.floor(pos), F.ceil(pos))
    )
    return lower + (upper - lower) * (pos - F.floor(pos))


def _make_resampler(
    num_resamples: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a self-contained ``mapInArrow`` function; executors need numpy but not this package."""
    max_lookup_mean, chunk_size = 16, 256

    def build_poisson_lookup(mean: int) -> np.ndarray:
        """Build an inverse CDF table that maps each 16-bit value to a Poisson sample."""
        pmf = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(64)]
        return np.searchsorted(np.cumsum(pmf), (np.arange(2**16) + 0.5) / 2**16)

    def sample_weights(
        seeds: np.ndarray, counts: np.ndarray, lookup: np.ndarray
    ) -> np.ndarray:
        """Sample a weight per row and resample, using a separate SplitMix64 stream for each row."""
        steps = np.arange(1, math.ceil(num_resamples / 4) + 1, dtype=np.uint64)
        bits = seeds[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        bits ^= bits >> np.uint64(31)
        offsets = (np.minimum(counts, max_lookup_mean)[:, None] - 1) * 2**16
        weights = lookup.take(offsets + bits.view(np.uint16)[:, :num_resamples]).astype(
            float
        )
        for i in np.flatnonzero(counts > max_lookup_mean):
            weights[i] = np.random.default_rng(seeds[i]).poisson(
                counts[i], num_resamples
            )
        return weights

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        means = range(1, max_lookup_mean + 1)
        lookup = np.concatenate([build_poisson_lookup(mean) for mean in means]).astype(
            np.uint8
        )
        for batch in filter(len, batches):
            cols = {name: batch[name].to_numpy() for name in batch.schema.names}
            campaigns, campaign_idx = np.unique(
                cols["campaign_id"], return_inverse=True
            )
            sums = {
                name: np.zeros((len(campaigns), num_resamples))
                for name in ("clicks", "spent")
            }
            # Process small chunks so that the weights fit in the CPU cache.
            for start in range(0, len(batch), chunk_size):
                chunk = slice(start, start + chunk_size)
                weights = sample_weights(
                    cols["seed"][chunk].view(np.uint64), cols["copies"][chunk], lookup
                )
                group_idx, offsets = np.unique(campaign_idx[chunk], return_index=True)
                for name, total in sums.items():
                    total[group_idx] += np.add.reduceat(
                        weights * cols[name][chunk, None], offsets
                    )
            arrays = {name: pa.array(list(total)) for name, total in sums.items()}
            yield pa.record_batch({"campaign_id": campaigns, **arrays})

    return resample
