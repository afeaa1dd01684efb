"""Quality classifier using gradient-boosted trees over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlogs.llm.arrays import list_array
from adlogs.llm.boosting import Forest, fit_forest
from adlogs.llm.sampling import bounded_sample
from adlogs.llm.statistics import text_statistics
from adlogs.llm.texts import map_texts

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

_FEATURES_PER_TREE = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_trees: int = 80,
    depth: int = 4,
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text``, joining on ``doc_id``.

    The model is fitted on at most ``max_examples`` labelled documents, sampled by id hash. Null
    labels and null ids are ignored, and conflicting labels are averaged. With no labelled
    documents, the model scores every text 0.5.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    examples = (
        documents.select("doc_id", "text")
        .join(
            F.broadcast(bounded_sample(mean_labels, "doc_id", max_examples)), "doc_id"
        )
        .select(
            "doc_id",
            "label",
            map_texts("text", _extract_feature_lists, "array<double>").alias("row"),
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id", "row"))
        .limit(max_examples)
        .toArrow()
    )
    features = examples["row"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, _extract_features(pa.array([""])).shape[1])
    return fit_forest(
        features, examples["label"].to_numpy(), num_trees, depth, _FEATURES_PER_TREE
    )


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the probability that a text of any length is high quality. Null is scored as empty."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probabilities(_extract_features(texts))),
        "double",
    )


def filter_by_quality(
    documents: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, preserving all columns.

    The score depends only on the text, so duplicate rows are kept or dropped together and nulls in
    other columns have no effect. Empty input produces no rows.
    """
    return documents.filter(quality_score("text", model) >= threshold)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    return list_array(features.ravel(), features.shape[1] * np.arange(len(texts) + 1))
