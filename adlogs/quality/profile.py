"""Column-level data profiling with exact statistics."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from adlogs.functions.numbers import missing_sql
from adlogs.functions.text import quoted
from adlogs.operators.frames import create_local_df, union_all
from adlogs.schema import MEASURES
from adlogs.sources import inputs


def profile_columns(df: DataFrame, mean_columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute each column's missing and distinct counts, numeric range and max string length.

    Means are limited to ``mean_columns``, since averaging an ID is meaningless. Each column is
    scanned once and reduced to value counts before the shuffle; all statistics derive from those.
    """
    names_by_type = defaultdict(list)
    for field in df.schema:
        names_by_type[field.dataType].append(field.name)
    count_dfs = [
        _value_counts(df, names, data_type)
        for data_type, names in names_by_type.items()
    ]
    # Add a zero-count row per column so that an empty table still lists all of its columns.
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(name, False, None, None, 0) for name in df.columns],
        "column_name string, present boolean, number double, length int, rows bigint",
    )
    mean = F.expr("try_divide(sum(number * rows), sum(rows) FILTER (WHERE present))")
    return (
        union_all([*count_dfs, zero_counts_df])
        .groupBy("column_name")
        .agg(
            F.expr("sum(rows) FILTER (WHERE NOT present) AS missing"),
            F.expr("count_if(present) AS distinct_values"),
            F.when(_is_numeric(df), F.expr("sum(if(number < 0, rows, 0))")).alias(
                "negatives"
            ),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.when(F.col("column_name").isin(list(mean_columns)), mean).alias(
                "mean_value"
            ),
            F.expr("max(length) AS max_length"),
        )
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the latest raw export, before any cleaning."""
    return profile_columns(inputs.read(spark, source, inputs.LATEST_EXPORT))


def _is_numeric(df: DataFrame) -> Column:
    numeric_names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return F.col("column_name").isin(numeric_names)


def _value_counts(df: DataFrame, names: list[str], data_type: DataType) -> DataFrame:
    present_sql = f"NOT {missing_sql(StructField('value', data_type))}"
    number_sql = (
        f"if({present_sql}, value, NULL)"
        if isinstance(data_type, NumericType)
        else "NULL"
    )
    length_sql = "length(value)" if isinstance(data_type, StringType) else "NULL"
    return (
        df.unpivot([], [quoted(name) for name in names], "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .selectExpr(
            "column_name",
            f"{present_sql} AS present",
            f"double({number_sql}) AS number",
            f"int({length_sql}) AS length",
            "count AS rows",
        )
    )
