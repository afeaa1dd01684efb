"""Save and load fitted models so that later applications can use them without retraining.

A model's folder holds its parameters as JSON and any data that grows with the corpus as Parquet.
The parameters are written last, so an incomplete save cannot be loaded. Nothing is overwritten.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from adlogs.llm.boosting import Forest
from adlogs.llm.dimension_scan import Checkpoints
from adlogs.llm.neighbours import VectorIndex
from adlogs.llm.urls import UrlModel
from adlogs.operators.joins import broadcast_if_small
from adlogs.sources.storage import Folder

_ROWS = "rows"


def save_quality_model(spark: SparkSession, model: Forest, location: str) -> None:
    """Save the model from ``train_quality_model`` to a new folder."""
    _save(Folder(spark, location), "quality_model", vars(model))


def load_quality_model(spark: SparkSession, location: str) -> Forest:
    """Load a saved quality classifier. Its scores are identical to the original's."""
    return _deserialise_forest(
        _load_parameters(Folder(spark, location), "quality_model")
    )


def save_url_model(spark: SparkSession, model: UrlModel, location: str) -> None:
    """Save the trees and suffix statistics from ``train_url_model`` to a new folder."""
    _save(Folder(spark, location), "url_model", vars(model.forest), model.suffixes)


def load_url_model(spark: SparkSession, location: str) -> UrlModel:
    """Load a saved URL model. Unseen suffixes are treated as having no URLs."""
    folder = Folder(spark, location)
    forest = _deserialise_forest(_load_parameters(folder, "url_model"))
    return UrlModel(forest, broadcast_if_small(spark.read.parquet(folder.path(_ROWS))))


def save_index(spark: SparkSession, index: VectorIndex, location: str) -> None:
    """Save the index from ``build_index``, including its vectors, to a new folder."""
    parameters = {
        "rotation": index.rotation,
        "centroids": index.centroids,
        "probes": index.probes,
        "rows_per_block": index.rows_per_block,
        **index.tests._asdict(),
    }
    _save(Folder(spark, location), "vector_index", parameters, index.blocks)


def load_index(spark: SparkSession, location: str) -> VectorIndex:
    """Load a saved index. Its vectors are read lazily at search time."""
    folder = Folder(spark, location)
    parameters = _load_parameters(folder, "vector_index")
    return VectorIndex(
        spark.read.parquet(folder.path(_ROWS)),
        np.array(parameters["rotation"]),
        np.array(parameters["centroids"], np.float32),
        parameters["probes"],
        Checkpoints(np.array(parameters["ends"]), np.array(parameters["shares"])),
        parameters["rows_per_block"],
    )


def _save(
    folder: Folder, model_type: str, parameters: Mapping, df: DataFrame | None = None
) -> None:
    if folder.names():
        raise FileExistsError(f"{folder.location} is not empty")
    if df is not None:
        df.write.parquet(folder.path(_ROWS))
    json_parameters = {
        name: np.asarray(value).tolist() for name, value in parameters.items()
    }
    folder.create_json(f"{model_type}.json", json_parameters)


def _load_parameters(folder: Folder, model_type: str) -> dict:
    if not folder.exists(f"{model_type}.json"):
        raise FileNotFoundError(f"{folder.location} holds no complete {model_type}")
    return folder.read_json(f"{model_type}.json")


def _deserialise_forest(parameters: dict) -> Forest:
    arrays = (np.array(parameters[name]) for name in ("feature", "threshold", "leaf"))
    return Forest(parameters["prior"], *arrays)
