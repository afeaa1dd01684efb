"""Skew-tolerant joins of a large DataFrame to a lookup table of any size with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from adlogs.functions.logic import all_of
from adlogs.functions.text import quoted
from adlogs.sources.scratch import materialize_and_aggregate

BROADCAST_BYTES_SETTING = "spark.adlogs.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_BYTES = 16
_FIELD_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its measured size allows.

    Broadcasting avoids shuffling the large side, so key skew has no effect. Above the threshold,
    a sort-merge join shuffles both sides. Checkpointing keeps that plan simple enough for AQE's
    skew join optimisation, which does not apply when the join is adjacent to an aggregation.
    """
    fixed_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(lookup_df.columns))
    variable_bytes = [
        F.expr(f"coalesce(octet_length(string({quoted(field.name)})), 0)")
        for field in lookup_df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    materialized_df, size_bytes = materialize_and_aggregate(
        lookup_df, F.sum(sum(variable_bytes, fixed_bytes))
    )
    is_small = (size_bytes or 0) <= _get_broadcast_threshold(lookup_df.sparkSession)
    return materialized_df.hint("broadcast" if is_small else "merge")


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Check whether ``row_count`` rows fit the broadcast threshold. Assumes fixed-width columns."""
    row_bytes = _ROW_BYTES + _FIELD_BYTES * len(df.columns)
    return row_count * row_bytes <= _get_broadcast_threshold(df.sparkSession)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys.

    A null-safe join never shares a shuffle with an upstream or downstream aggregation on the same
    keys. This lets Spark split skewed partitions, which a shared shuffle would prevent.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
