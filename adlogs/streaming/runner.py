"""Read incoming files as a stream and apply each micro-batch exactly once.

Records may be restated or redelivered arbitrarily late, and results must not depend on arrival
order, so a watermark could never evict state. Jobs therefore store their state in append-only
tables partitioned by week, and each micro-batch reads only the dates that it references.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlogs.sources import inputs
from adlogs.sources.storage import Folder
from adlogs.sources.tables import Table
from adlogs.sources.warehouse import Warehouse

# Limits micro-batch size so that a large backlog is processed incrementally.
BATCH_BYTES_SETTING = "spark.adlogs.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 1024**4

BatchJob = Callable[[DataFrame, int, Warehouse], None]


def read_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input directory or single file as a stream, using its declared schema."""
    folder = Folder(spark, inputs.location(source, name))
    if not folder.exists():
        raise FileNotFoundError(folder.location)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    parent, _, basename = folder.location.rpartition("/")
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(inputs.SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(f"{parent}/{{{basename}}}")


def run_stream(
    name: str,
    stream_df: DataFrame,
    job: BatchJob,
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Run ``job`` on each micro-batch, resuming from the stream's checkpoint in the warehouse.

    Returns once all available input has been processed, unless ``every`` sets a trigger interval
    such as "5 minutes". Spark may replay the last batch on restart, so ``job`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: job(batch_df, batch_id, warehouse)
        )
        .option("checkpointLocation", warehouse.location(f"_checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if its batch ID is already committed."""
    last_batch_id = table.position()
    if last_batch_id is None or last_batch_id < batch_id:
        table.append(df, batch_id)
    elif last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.location} is ahead of its stream; was the checkpoint lost?"
        )
