"""Load successive exports into a star schema whose surrogate keys are stable across loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.errors import DataError
from adlogs.operators.cleaning import clean_logs
from adlogs.operators.frames import sum_columns, union_all
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.operators.models import SEGMENT_KEYS, with_report_labels
from adlogs.operators.ranking import with_row_numbers
from adlogs.schema import AUDIENCE_COLUMNS, MEASURES
from adlogs.sources import inputs
from adlogs.sources.scratch import materialize, materialize_and_aggregate
from adlogs.sources.warehouse import Warehouse

AD_FACTS = "ad_facts"


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate ``key`` per combination of ``attributes``, including nulls."""

    name: str
    key: str
    attributes: tuple[str, ...]

    def add_members(self, new_members: DataFrame, warehouse: Warehouse) -> None:
        """Append new, distinct members with surrogate keys continuing from the current maximum."""
        table, max_key = warehouse.table(self.name), 0
        if table.exists():
            max_key = table.read().agg(F.max(self.key)).first()[0] or 0
        numbered = with_row_numbers(
            new_members.select(*self.attributes), [], self.attributes
        )
        table.append(
            numbered.selectExpr(f"position + {max_key} AS {self.key}", *self.attributes)
        )


DIMENSIONS = (
    Dimension("campaign_dimension", "campaign_key", ("campaign_id", "fb_campaign_id")),
    Dimension("audience_dimension", "audience_key", AUDIENCE_COLUMNS),
)
_DIMENSION_KEYS = [dimension.key for dimension in DIMENSIONS]


def load_export(logs: DataFrame, load_no: int, warehouse: Warehouse) -> int:
    """Clean an export, write it to this load's fact partition and return the row count.

    Dimension members are written before the facts that reference them, so an interrupted load is
    safe to retry. A retry overwrites only its own partition.
    """
    cleaned = facts = with_report_labels(clean_logs(logs)).select(
        "ad_id", *SEGMENT_KEYS, *MEASURES
    )
    extend_dimensions(cleaned, warehouse)
    for dimension in DIMENSIONS:
        members = broadcast_if_small(warehouse.read(dimension.name))
        facts = join_null_safe(facts, members, dimension.attributes, "left")
    table = warehouse.table(AD_FACTS, partition_by="load_no")
    facts = facts.select(
        F.lit(load_no).alias("load_no"), "ad_id", *_DIMENSION_KEYS, *MEASURES
    )
    rows_written = table.replace_partitions(facts, [load_no])
    check_referential_integrity(table.read([load_no]), warehouse)
    return rows_written


def extend_dimensions(df: DataFrame, warehouse: Warehouse) -> None:
    """Insert new members into each dimension, finding them in a single scan of ``df``.

    The new members are materialized because assigning keys takes several passes. An existing
    dimension with no new members is left unchanged.
    """
    predicates = [F.col("dimension") == index for index in range(len(DIMENSIONS))]
    new_members, new_counts = materialize_and_aggregate(
        _find_new_members(df, warehouse),
        F.struct(*map(F.count_if, predicates)),
        materialize,
    )
    for dimension, predicate, new_count in zip(
        DIMENSIONS, predicates, new_counts, strict=True
    ):
        if new_count or not warehouse.table(dimension.name).exists():
            dimension.add_members(new_members.filter(predicate), warehouse)


def check_referential_integrity(facts: DataFrame, warehouse: Warehouse) -> None:
    """Raise ``DataError`` if a fact has an orphaned foreign key or a dimension key is duplicated."""
    keys = facts.select(*[F.col(dim.key).alias(dim.name) for dim in DIMENSIONS])
    fact_keys = keys.unpivot([], keys.columns, "dimension", "key").withColumn(
        "members", F.lit(0)
    )
    dimension_keys = [
        warehouse.read(dim.name).selectExpr(
            f"'{dim.name}' AS dimension", f"{dim.key} AS key", "1 AS members"
        )
        for dim in DIMENSIONS
    ]
    all_keys = union_all([fact_keys, *dimension_keys])
    counts = all_keys.groupBy("dimension", "key").agg(*sum_columns("members"))
    if violation := counts.filter("members != 1").first():
        raise DataError(
            f"{violation.dimension} has {violation.members} members with the key {violation.key}"
        )


def read_denormalised_facts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to the campaign and audience dimensions."""
    facts = warehouse.read(AD_FACTS)
    for dimension in DIMENSIONS:
        facts = facts.join(
            broadcast_if_small(warehouse.read(dimension.name)), dimension.key
        )
    return facts.select("load_no", "ad_id", *_DIMENSION_KEYS, *SEGMENT_KEYS, *MEASURES)


def build_star_schema(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish the prior and latest exports as facts with shared campaign and audience keys.

    The latest export is loaded twice to simulate a retry. Returns the denormalised facts.
    """
    warehouse = Warehouse.at(spark, root)
    exports = {1: inputs.PRIOR_EXPORT, 2: inputs.LATEST_EXPORT}
    for load_no in (1, 2, 2):
        load_export(inputs.read(spark, source, exports[load_no]), load_no, warehouse)
    return read_denormalised_facts(warehouse)


def _find_new_members(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return attribute combinations not yet stored; ``dimension`` indexes into ``DIMENSIONS``."""
    index_exprs = [
        F.when(F.grouping(dim.attributes[0]) == 0, index)
        for index, dim in enumerate(DIMENSIONS)
    ]
    combinations = df.groupingSets(
        [dim.attributes for dim in DIMENSIONS], *SEGMENT_KEYS
    )
    incoming = combinations.agg(F.coalesce(*index_exprs).alias("dimension"))
    dimension_dfs = [
        warehouse.read(dim.name).selectExpr(*dim.attributes, f"{index} AS dimension")
        for index, dim in enumerate(DIMENSIONS)
        if warehouse.table(dim.name).exists()
    ]
    # The empty DataFrame supplies the columns of any dimension table that does not exist yet.
    existing = union_all([incoming.limit(0), *dimension_dfs], fill=True)
    return join_null_safe(incoming, existing, incoming.columns, "left_anti")
