"""Load and broadcast the vocabulary files of public tokenizers."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024


def broadcast_vocabulary(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a vocabulary's bytes to the executors, so that only the driver needs the file.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(path.read_bytes())
