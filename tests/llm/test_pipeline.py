"""Test the corpus pipeline on documents with injected defects. The credential is fake test data."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adlogs.sources.scratch import materialize
from tests.llm.corpus import replace_words, make_df, sort_rows, collect_sorted

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def load_clean_texts(source: str) -> list[str]:
    """Load long texts labelled high quality, without secrets, contamination or shared sentences."""
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet")
        for name in ("documents", "labels")
    }
    items = pq.read_table(f"{source}/benchmark.parquet")["text"].to_pylist()
    texts, seen = [], set()
    for row in (
        tables["documents"]
        .join(tables["labels"], "doc_id")
        .sort_by("doc_id")
        .to_pylist()
    ):
        text, sentences = row["text"], {
            part for part in row["text"].split(".") if len(part) > 40
        }
        is_clean = "token" not in text and not any(item[:60] in text for item in items)
        if row["quality"] and len(text) > 2000 and is_clean and not sentences & seen:
            texts.append(text)
        seen |= sentences
    return texts


def test_each_stage_removes_only_its_target_defect(spark, medium_source):
    clean = load_clean_texts(medium_source)[:12]
    item = pq.read_table(f"{medium_source}/benchmark.parquet")["text"][0].as_py()
    texts = dict(enumerate(clean[:9]))
    texts |= {
        20: clean[9].upper().replace(" ", "!! "),
        21: clean[0],
        22: replace_words(clean[1], 2, 0),
        23: f"{clean[10]} {item}",
        24: f"{clean[11]} password = hunter2222",
    }
    docs_df = make_df(
        spark, [(n, text, "en", "web", len(text)) for n, text in texts.items()], COLUMNS
    )
    schema, expected_ids = docs_df.dtypes, set(texts)
    dropped_ids_by_stage = [{20}, {21, 22}, {23}, set()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, medium_source))
        expected_ids -= dropped_ids
        assert docs_df.dtypes == schema
        assert collect_sorted(docs_df, "doc_id") == sorted(zip(expected_ids))
    texts[24] = texts[24].replace("hunter2222", "<SECRET>")
    expected_rows = [
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in sorted(expected_ids)
    ]
    assert collect_sorted(docs_df, "doc_id", "text", "n_chars") == expected_rows
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, medium_source)
    assert collect_sorted(packed_df.filter("start = 0"), "doc_id") == sorted(
        zip(expected_ids)
    )


def test_every_stage_handles_edge_case_rows(spark, medium_source):
    first, second, *others = load_clean_texts(medium_source)
    rows = [
        (None, first),
        (1, second),
        (1, second),
        (2, None),
        (3, ""),
        (4, "\n".join(others)),
    ]
    docs_df = make_df(spark, [(*row, None, None, None) for row in rows], COLUMNS)
    results = {
        name: stage(spark, docs_df, medium_source)
        for name, stage in corpus_pipeline.STAGES
    }
    retained_ids = {
        doc_id for (doc_id,) in collect_sorted(results["quality_classifier"], "doc_id")
    }
    assert retained_ids in ({None, 1, 4}, {None, 1, 2, 3, 4})
    assert collect_sorted(results["minhash_near_dedup"], "doc_id", "text") == sort_rows(
        set(rows)
    )
    assert (
        collect_sorted(results["benchmark_decontamination"], "doc_id", "text") == rows
    )
    assert collect_sorted(results["secret_scans"], "doc_id", "text") == rows
    assert collect_sorted(results["packing"].filter("start = 0"), "doc_id") == [
        row[:1] for row in rows
    ]


def test_empty_source_tables_produce_no_sequences(spark, small_source, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{small_source}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumes_from_failed_stage(spark, small_source, tmp_path, monkeypatch):
    expected = collect_sorted(corpus_pipeline.run(spark, small_source))
    started_stages = []

    def instrument_stage(name, stage):
        def run_stage(*args):
            started_stages.append(name)
            should_fail = name == "secret_scans" and started_stages.count(name) == 1
            df = stage(*args)
            return (
                df.filter("assert_true(doc_id < 9, 'made-up crash') IS NULL")
                if should_fail
                else df
            )

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="made-up crash"):
        corpus_pipeline.run_resumable(spark, small_source, str(tmp_path))
    results = corpus_pipeline.run_resumable(spark, small_source, str(tmp_path))
    assert started_stages == [*list(results)[:4], "secret_scans", "packing"]
    assert collect_sorted(results["packing"]) == expected


def test_rejects_output_path_used_for_another_source(
    spark, small_source, medium_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    corpus_pipeline.run_resumable(spark, small_source, str(tmp_path))
    with pytest.raises(FileExistsError, match="another source"):
        corpus_pipeline.run_resumable(spark, medium_source, str(tmp_path))
