"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory containing
the labelled documents and the benchmark. All but the last preserve their input columns. See each
stage's operator for how it handles nulls, empty text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.llm.decontamination import drop_contaminated
from adlogs.llm.near_duplicates import drop_near_duplicates
from adlogs.llm.packing import tokenise_into_pieces, pack
from adlogs.llm.quality import filter_by_quality
from adlogs.llm.queries import quality_model
from adlogs.llm.secrets import redact_secrets
from adlogs.sources import inputs
from adlogs.sources.scratch import materialize
from adlogs.sources.storage import Folder
from adlogs.sources.tables import Table

_PROVENANCE_FILE = "_origin.json"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, inputs.read(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` to match, preserving all rows and null values."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    n_chars = F.col("n_chars")
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Null or empty text yields only the end token. Use ``packing.assemble_sequences`` to concatenate
    the chunks into sequences.
    """
    return pack(tokenise_into_pieces(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output as Parquet."""
    docs = inputs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but save each stage's result as a table in ``output`` and return them by name.

    Each stage commits atomically, so rerunning after a crash resumes at the incomplete stage.
    An ``output`` directory is tied to one source directory, whose files must not change.
    """
    output_dir = Folder(spark, output)
    provenance = {"source": Folder(spark, sf_dir).location}
    docs = inputs.read(spark, sf_dir, "documents")
    results = {}
    if not output_dir.exists(_PROVENANCE_FILE):
        output_dir.create_json(_PROVENANCE_FILE, provenance)
    if output_dir.read_json(_PROVENANCE_FILE) != provenance:
        raise FileExistsError(
            f"{output_dir.location} holds the stages of another source"
        )
    for name, stage in STAGES:
        table = Table(spark, output_dir.path(name))
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = results[name] = table.read()
    return results
