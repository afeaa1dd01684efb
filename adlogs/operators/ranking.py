"""Exact order statistics for groups too large for one task.

A window processes each group in a single task, and one campaign may hold a third of all rows.
Instead, rows are range-partitioned into evenly sized, ordered partitions (slices). Each slice is
aggregated independently, and groups that span several slices are combined using cumulative offsets.

Rows with equal keys stay in one slice, so pre-aggregate frequent ties or add a unique tiebreaker
column. Range boundaries are resampled in every job, so the slices must be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlogs.functions.windows import so_far, whole
from adlogs.operators.frames import sum_columns
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
# Bins per factor of e in the median histogram. The full range of doubles fits in 12,000 bins.
_BINS_PER_LOG_UNIT = 8


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a one-based row number in ``place``.

    Spark pushes limits of up to 1000 below the shuffle, so each task shuffles at most ``limit``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's one-based ``position`` within its group, and the ``group_size``."""
    numbered = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    offsets = (
        numbered.groupBy(*group_by, _SLICE_COLUMN)
        .agg(F.count("*").alias("rows"), F.max("_row").alias("last_row"))
        .select(
            *group_by,
            _SLICE_COLUMN,
            (F.sum("rows").over(so_far(group_window)) - F.col("last_row")).alias(
                "_offset"
            ),
            F.sum("rows").over(whole(group_window)).alias("group_size"),
        )
    )
    return join_null_safe(
        numbered, broadcast_if_small(offsets), [*group_by, _SLICE_COLUMN]
    ).select(*df.columns, F.expr("_row + _offset AS position"), "group_size")


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<weight>`` and group total ``group_<weight>``."""
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    keys = [*group_by, _SLICE_COLUMN]
    slice_window = Window.partitionBy(*keys).orderBy(*order_by)
    totals = {}
    for weight in weights:
        offset = F.expr(f"coalesce(_before_{weight}, 0)")
        totals[f"running_{weight}"] = offset + F.sum(weight).over(so_far(slice_window))
        totals[f"group_{weight}"] = F.coalesce(
            f"_all_{weight}", F.sum(weight).over(whole(slice_window))
        )
    # Safe to broadcast: only a slice's first and last groups can span slices, so at most two rows each.
    offsets = F.broadcast(_compute_slice_offsets(partitioned, group_by, weights))
    joined = join_null_safe(partitioned, offsets, keys, "left")
    return joined.withColumns(totals).select(*df.columns, *totals)


def compute_lower_medians(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's ``row_count`` n and exact ``median``, the value at position ceil(n / 2).

    A coarse histogram locates the bin containing each median, so only the values in those bins
    need sorting. Values must be finite numbers.
    """
    binned = df.select(
        *group_by,
        value_column,
        F.floor(F.asinh(value_column) * _BINS_PER_LOG_UNIT).alias("_bin"),
    )
    group_window = Window.partitionBy(*group_by).orderBy("_bin")
    median_bins = (
        binned.groupBy(*group_by, "_bin")
        .count()
        .withColumns(
            {
                "row_count": F.sum("count").over(whole(group_window)),
                "below": F.sum("count").over(so_far(group_window)) - F.col("count"),
            }
        )
        .withColumn("place_in_bin", F.expr("(row_count + 1) DIV 2 - below"))
        .filter("place_in_bin BETWEEN 1 AND count")
        .select(*group_by, "_bin", "row_count", "place_in_bin")
    )
    candidates = (
        join_null_safe(binned, broadcast_if_small(median_bins), [*group_by, "_bin"])
        .groupBy(*group_by, "row_count", "place_in_bin", value_column)
        .count()
    )
    return (
        with_running_totals(candidates, group_by, [value_column], ["count"])
        .filter("place_in_bin BETWEEN running_count - count + 1 AND running_count")
        .selectExpr(*group_by, "row_count", f"{value_column} AS median")
    )


def _compute_slice_offsets(
    partitioned: DataFrame, group_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        partitioned.groupBy(*group_by, _SLICE_COLUMN)
        .agg(*sum_columns(*weights))
        .select(
            *group_by,
            _SLICE_COLUMN,
            F.count("*").over(whole(group_window)).alias("_slices"),
            *[
                F.sum(weight).over(preceding_window).alias(f"_before_{weight}")
                for weight in weights
            ],
            *[
                F.sum(weight).over(whole(group_window)).alias(f"_all_{weight}")
                for weight in weights
            ],
        )
        .filter("_slices > 1")
    )
