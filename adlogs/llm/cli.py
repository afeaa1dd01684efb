"""Run one training data preprocessing operator, reading Parquet and writing to a new directory."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adlogs.llm import (
    neighbours,
    packing,
    quality,
    saved_models,
    secrets,
    sharding,
    urls,
    warc,
)
from adlogs.llm.decontamination import MIN_CONTAINMENT, drop_contaminated
from adlogs.llm.near_duplicates import SIMILARITY, drop_near_duplicates
from adlogs.llm.repeated_spans import remove_repeated_spans
from adlogs.session import build_session
from adlogs.sources.storage import Folder


def train_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Fit the quality classifier on labelled documents and save it."""
    model = quality.train_quality_model(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    saved_models.save_quality_model(spark, model, output)


def filter_quality(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = quality.THRESHOLD,
) -> None:
    """Filter documents using a saved quality classifier."""
    classifier = saved_models.load_quality_model(spark, model)
    quality.filter_by_quality(
        spark.read.parquet(documents), classifier, threshold
    ).write.parquet(output)


def train_urls(spark: SparkSession, labels: str, output: str) -> None:
    """Fit the URL filter on (url, verdict) rows and save it."""
    saved_models.save_url_model(
        spark, urls.train_url_model(spark.read.parquet(labels)), output
    )


def judge_urls(
    spark: SparkSession,
    pages: str,
    model: str,
    output: str,
    threshold: float = urls.BLOCK_THRESHOLD,
) -> None:
    """Classify each page as allowed or blocked using a saved URL filter."""
    url_model = saved_models.load_url_model(spark, model)
    urls.judge_urls(
        spark.read.parquet(pages), url_model, threshold=threshold
    ).write.parquet(output)


def deduplicate(
    spark: SparkSession, documents: str, output: str, similarity: float = SIMILARITY
) -> None:
    """Keep one document from each group of near duplicates."""
    drop_near_duplicates(
        spark.read.parquet(documents), similarity=similarity
    ).write.parquet(output)


def remove_repeats(spark: SparkSession, documents: str, output: str) -> None:
    """Remove text spans that already occur earlier in the corpus."""
    remove_repeated_spans(spark.read.parquet(documents)).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    containment: float = MIN_CONTAINMENT,
) -> None:
    """Drop documents that contain a benchmark item."""
    documents_df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    drop_contaminated(
        documents_df, benchmark_df, min_containment=containment
    ).write.parquet(output)


def redact_secrets(spark: SparkSession, documents: str, output: str) -> None:
    """Redact the secrets in each document."""
    secrets.redact_secrets(spark.read.parquet(documents)).write.parquet(output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = packing.CONTEXT_LENGTH,
) -> None:
    """Tokenise the documents and pack them into training sequences."""
    chunks = packing.tokenise_into_pieces(spark.read.parquet(documents), window)
    packing.assemble_sequences(packing.pack(chunks, window), window).write.parquet(
        output
    )


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    max_bytes: int = sharding.MAX_SHARD_BYTES,
) -> None:
    """Write the documents as shards of bounded size."""
    sharding.write_shards(spark.read.parquet(documents), output, max_bytes)


def build_index(spark: SparkSession, vectors: str, output: str) -> None:
    """Index embeddings and save the index."""
    saved_models.save_index(
        spark, neighbours.build_index(spark.read.parquet(vectors)), output
    )


def search(
    spark: SparkSession,
    queries: str,
    index: str,
    output: str,
    k: int = neighbours.NEIGHBOURS,
) -> None:
    """Find each query's nearest neighbours in a saved index."""
    vector_index = saved_models.load_index(spark, index)
    neighbours.search(vector_index, spark.read.parquet(queries), k).write.parquet(
        output
    )


def write_warc(spark: SparkSession, pages: str, output: str) -> None:
    """Write pages as WARC archives."""
    warc.write_warc(spark.read.parquet(pages), output)


def read_warc(spark: SparkSession, archives: str, output: str) -> None:
    """Read and verify the records in a directory of WARC archives."""
    warc.read_warc(spark, archives).write.parquet(output)


COMMANDS = (
    train_quality,
    filter_quality,
    train_urls,
    judge_urls,
    deduplicate,
    remove_repeats,
    decontaminate,
    redact_secrets,
    pack,
    shard,
    build_index,
    search,
    write_warc,
    read_warc,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    spark = build_session()
    if Folder(spark, options["output"]).exists():
        parser.error(f"{options['output']} exists already")
    command(spark, **options)


def _build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per command and one option per command parameter."""
    parser = ArgumentParser(prog="python -m adlogs.llm", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subcommand = subcommands.add_parser(name, help=summary, description=summary)
        subcommand.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subcommand.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                required=required,
                default=parameter.default,
                help="a location" if required else "default: %(default)s",
            )
    return parser
