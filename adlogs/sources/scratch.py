"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from adlogs.sources.storage import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlogs-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    shared_dir = get_shared_folder(spark)
    name = f"adlogs-{purpose}-{uuid.uuid4().hex}"
    Folder(spark, shared_dir).create_temporary(name)
    return f"{shared_dir}/{name}"


def materialize(frame: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet so downstream reads scan only what they need.

    The data is read back with its original schema unless a storage-compatible ``schema`` is given.
    """
    location = create_scratch_folder(frame.sparkSession, "rows")
    frame.write.parquet(location, mode="append")
    return frame.sparkSession.read.schema(schema or frame.schema).parquet(location)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Cheaper than Parquet for small DataFrames.

    Iterative self-joins must use ``materialize``. A checkpoint preserves Spark's size estimate,
    which each self-join squares, until multiplying the estimates takes hours.
    """
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_aggregate(
    frame: DataFrame,
    agg_expr: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and evaluate an aggregate over it in the same job."""
    observation = Observation()
    materialized_df = materialize_fn(
        frame.observe(observation, agg_expr.alias("measure"))
    )
    return materialized_df, observation.get["measure"]
