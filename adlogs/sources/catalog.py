"""Register published tables as catalog views for SQL clients and dashboards."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from adlogs.errors import TableNotFoundError
from adlogs.functions.text import quoted
from adlogs.sources.tables import partition_of
from adlogs.sources.warehouse import Warehouse


def register_views(
    warehouse: Warehouse, table_names: Iterable[str], database: str
) -> None:
    """Create or replace the view ``<database>.<name>`` in the Spark catalog for each table.

    A view preserves the table's column comments. It is pinned to the current table version until
    it is registered again, so clients need never see tables from a run that later failed.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name in table_names:
        table = warehouse.table(name)
        if not table.folders():
            raise TableNotFoundError(f"no rows are published at {table.location}")
        schema = table.read().schema
        query = " UNION ALL ".join(
            _build_select_sql(folder, schema) for folder in table.folders()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}"
        )


def _build_select_sql(folder: str, schema: StructType) -> str:
    select_exprs = {name: quoted(name) for name in schema.names}
    if partition_value := partition_of(folder):
        name = folder.rpartition("/")[2].removesuffix(f"={partition_value}")
        data_type = schema[name].dataType.simpleString()
        select_exprs[name] = (
            f"CAST('{partition_value}' AS {data_type}) AS {quoted(name)}"
        )
    return f"SELECT {', '.join(select_exprs.values())} FROM parquet.{quoted(folder)}"
