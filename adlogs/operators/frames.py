"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adlogs.errors import DataError

MAX_PARTITIONS = 100_000


def sum_columns(*names: str, **aliases: str) -> list[Column]:
    """Build aliased sums, e.g. ``sum_columns("spent", purchases="approved_conversion")``."""
    columns = {**{name: name for name in names}, **aliases}
    return [F.expr(f"sum({column}) AS {name}") for name, column in columns.items()]


def union_all(frames: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is true, missing columns are set to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill), frames)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a run report, without a Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Above ``limit`` rows, raise ``DataError`` rather than truncate."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(f"more than {limit} {description}")
    return rows


def count_rows_by_partition(df: DataFrame, column: str) -> dict:
    """Return the row count for each value of a partition column."""
    counts = df.groupBy(column).count()
    return dict(collect_bounded(counts, MAX_PARTITIONS, f"values of {column}"))
