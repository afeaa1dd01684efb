"""Queries that run each operator on a full source table with its production settings.

The source folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.llm import neighbours, packing, quality, secrets, sharding, urls, warc
from adlogs.llm.boosting import Forest
from adlogs.llm.decontamination import find_contamination
from adlogs.llm.near_duplicates import find_near_duplicate_groups
from adlogs.llm.repeated_spans import remove_repeated_spans
from adlogs.sources import inputs
from adlogs.sources.scratch import create_scratch_folder

# Manual allow/block rules that override the model.
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)
IS_HELD_OUT = "crc32(CAST(string(doc_id) AS binary)) % 5 = 0"


def deduplicated_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that already occurred in the same document or an earlier one."""
    return remove_repeated_spans(inputs.read(spark, source, "documents"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Find which documents contain which benchmark items."""
    documents = inputs.read(spark, source, "documents")
    return find_contamination(documents, inputs.read(spark, source, "benchmark"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents as shards and return each document's shard assignment."""
    location = f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded_df = sharding.write_shards(
        inputs.read(spark, source, "documents"), location
    )
    return sharded_df.select("doc_id", *sharding.SHARD_COLUMNS)


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those with an id divisible by 20."""
    vectors = inputs.read(spark, source, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on labelled URLs."""
    pages = inputs.read(spark, source, "pages")
    model = urls.train_url_model(urls.label_urls(pages, URL_RULES))
    return urls.judge_urls(pages, model, URL_RULES).drop(*urls.FEATURES)


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts by known secret kind, a digest of those spans, and all spans."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    return secrets.scan_secrets(inputs.read(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.KNOWN_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.KNOWN_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_model(spark: SparkSession, source: str) -> Forest:
    """Train the quality classifier on the labels that are not held out."""
    labels = inputs.read(spark, source, "labels").filter(f"NOT {IS_HELD_OUT}")
    return quality.train_quality_model(inputs.read(spark, source, "documents"), labels)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = quality.quality_score("text", quality_model(spark, source))
    return (
        inputs.read(spark, source, "documents")
        .select("doc_id", F.expr(IS_HELD_OUT).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = packing.tokenise_into_pieces(inputs.read(spark, source, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles."""
    return find_near_duplicate_groups(
        inputs.read(spark, source, "documents"), shingle_words=2
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages as WARC archives and read them back, failing on any corrupt record."""
    location = create_scratch_folder(spark, "archives")
    warc.write_warc(inputs.read(spark, source, "pages"), location)
    integrity_check = F.assert_true(
        F.isnull("error"), F.concat_ws(": ", "file", "error")
    ).isNull()
    return (
        warc.read_warc(spark, location)
        .filter(integrity_check)
        .withColumn("payload_digest", F.substring_index("payload_digest", ":", -1))
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )
