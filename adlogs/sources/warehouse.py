"""Table names and their storage locations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from adlogs.sources.scratch import create_scratch_folder
from adlogs.sources.tables import Table

STAGING = "staging"
DAILY_AD_LOGS = "daily_ad_logs"
CAMPAIGN_DAILY_METRICS = "campaign_daily_metrics"
DATA_MODEL = "data_model"
CAMPAIGN_METRICS = "campaign_metrics"
NIGHTLY_TABLES = (
    STAGING,
    DAILY_AD_LOGS,
    CAMPAIGN_DAILY_METRICS,
    DATA_MODEL,
    CAMPAIGN_METRICS,
)

_CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored at ``<root>/<name>`` unless overridden in ``locations``.

    A read-only table may also refer to a Spark catalog table, e.g. ``catalog:ads.staging``.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, **locations: str) -> "Warehouse":
        """Return the warehouse at ``root``, or a new session-scoped one if no root is given."""
        return cls(spark, root or create_scratch_folder(spark, "warehouse"), locations)

    def location(self, name: str) -> str:
        """Return the storage location of the named table, model or checkpoint."""
        return self.locations.get(name, f"{self.root.rstrip('/')}/{name}")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        location = self.location(name)
        if location.startswith(_CATALOG_PREFIX):
            raise ValueError(f"{name} is {location}, which can only be read")
        return Table(self.spark, location, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of the named table."""
        location = self.location(name)
        if location.startswith(_CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(_CATALOG_PREFIX))
        return self.table(name).read()
