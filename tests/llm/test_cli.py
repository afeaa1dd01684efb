"""Tests for the CLI commands, including parity between saved and freshly fitted models."""

import pytest

from adlogs.llm import neighbours, quality, queries, saved_models, urls
from adlogs.llm.cli import main
from tests.llm.corpus import documents, make_df, make_text, collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output directory."""

    def run_command(name: str, **options: object) -> str:
        options = {"output": tmp_path / name, **options}
        main(
            [
                name,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ]
        )
        return str(options["output"])

    return run_command


def test_saved_classifier_matches_fitted_model(spark, run, small_source):
    paths = {name: f"{small_source}/{name}.parquet" for name in ("documents", "labels")}
    docs_df, labels_df = map(spark.read.parquet, paths.values())
    model_path = run("train-quality", **paths)
    fitted_model = quality.train_quality_model(docs_df, labels_df)
    expected, actual = (
        collect_sorted(docs_df.select("doc_id", quality.quality_score("text", model)))
        for model in (fitted_model, saved_models.load_quality_model(spark, model_path))
    )
    assert actual == expected
    output_path = run(
        "filter-quality", documents=paths["documents"], model=model_path, threshold=0.5
    )
    assert collect_sorted(spark.read.parquet(output_path), "doc_id") == [
        row[:1] for row in expected if row[1] >= 0.5
    ]
    with pytest.raises(FileExistsError):
        saved_models.save_quality_model(spark, fitted_model, model_path)
    with pytest.raises(FileNotFoundError, match="no complete vector_index"):
        saved_models.load_index(spark, model_path)


def test_saved_url_filter_matches_fitted_model(spark, run, small_source, tmp_path):
    pages_df = spark.read.parquet(f"{small_source}/pages.parquet")
    labelled_df = urls.label_urls(pages_df, queries.URL_RULES)
    labelled_df.write.parquet(str(tmp_path / "labels"))
    model_path = run("train-urls", labels=tmp_path / "labels")
    output_path = run(
        "judge-urls", pages=f"{small_source}/pages.parquet", model=model_path
    )
    expected_df = urls.judge_urls(pages_df, urls.train_url_model(labelled_df))
    assert collect_sorted(spark.read.parquet(output_path)) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize("indexed", ["true", "false"])
def test_saved_index_returns_same_neighbours(
    spark, run, small_source, tmp_path, indexed
):
    embeddings_path = f"{small_source}/embeddings.parquet"
    subset_path = str(tmp_path / "vectors")
    vectors_df = spark.read.parquet(embeddings_path)
    vectors_df.filter(indexed).write.parquet(subset_path)
    output_path = run(
        "search",
        queries=embeddings_path,
        index=run("build-index", vectors=subset_path),
        k=3,
    )
    expected_df = neighbours.search(
        neighbours.build_index(vectors_df.filter(indexed)), vectors_df, 3
    )
    assert collect_sorted(spark.read.parquet(output_path)) == collect_sorted(
        expected_df
    )


def test_text_commands_can_be_chained(spark, run, tmp_path):
    item, passage = make_text(1, 2), make_text(2, 6)
    # The password is fake test data.
    texts = [
        make_text(3),
        make_text(3),
        f"{make_text(4)} {item}",
        f"{make_text(5)} passwd=hunter2",
    ]
    texts += [f"{passage} {make_text(6)}", f"{passage} {make_text(7)}"]
    documents(spark, enumerate(texts)).write.parquet(str(tmp_path / "raw"))
    make_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "items")
    )
    docs_path = run("deduplicate", documents=tmp_path / "raw")
    docs_path = run("decontaminate", documents=docs_path, benchmark=tmp_path / "items")
    docs_path = run("redact-secrets", documents=docs_path)
    docs_path = run("remove-repeats", documents=docs_path)
    docs_path = run("shard", documents=docs_path, max_bytes=2000)
    expected = [
        (0, texts[0]),
        (3, f"{make_text(5)} passwd=<SECRET>"),
        (4, texts[4]),
        (5, make_text(7)),
    ]
    assert collect_sorted(spark.read.parquet(docs_path), "doc_id", "text") == expected
    sequences = spark.read.parquet(
        run("pack", documents=docs_path, window=128)
    ).collect()
    assert max(row.n_tokens for row in sequences) == 128
    assert {piece.doc_id for row in sequences for piece in row.pieces} == {0, 3, 4, 5}


def test_pages_round_trip_through_warc(spark, run, tmp_path):
    pages_df = make_df(
        spark, [(1, "http://a.test/", "é")], "page_id long, url string, html string"
    )
    pages_df.write.parquet(str(tmp_path / "pages"))
    records_path = run(
        "read-warc", archives=run("write-warc", pages=tmp_path / "pages")
    )
    assert collect_sorted(spark.read.parquet(records_path), "page_id", "payload") == [
        (1, "é".encode())
    ]


def test_rejects_existing_output_path(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("deduplicate", documents="never-read", output=tmp_path)
    assert "exists already" in capsys.readouterr().err
