from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtledger.llm.reports import read_corpus_table
from courtledger.sources.workspace import materialize
from tests.llm import brute

CONFLICTING_COLUMN_NAMES = [
    "score",
    "kept",
    "reason",
    "fingerprint",
    "doc",
    "id",
    "n_removed",
    "_row",
    "length",
]


@pytest.fixture(scope="module")
def steps(spark, corpus_folder) -> dict[str, list]:
    """Collect each stage's output for a corpus with duplicate rows, a null ID and conflicting column names."""
    docs = read_corpus_table(spark, corpus_folder, "documents")
    duplicates_df = docs.filter("doc_id < 30").withColumn(
        "doc_id", F.nullif(F.col("doc_id"), F.lit(3))
    )
    docs = docs.union(duplicates_df).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own"))
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_folder))
        results[name] = docs.collect()
    return results


def test_filters_only_drop_rows(steps):
    before = steps["input"]
    for name in ("toxicity", "quality_rules", "simhash_near_dedup"):
        after = steps[name]
        assert after[0].__fields__ == before[0].__fields__
        assert set(after) <= set(before) and len(before) / 2 < len(after) < len(before)
        before = after


def test_filter_results_match_labels(steps, corpus_folder):
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").drop_null().to_pylist()
    non_toxic_ids, high_quality_ids = (
        {row.doc_id for row in steps[name]} for name in ("toxicity", "quality_rules")
    )
    assert all(row["doc_id"] in non_toxic_ids for row in labels if not row["toxic"])
    assert (
        sum(row["doc_id"] in high_quality_ids for row in labels if not row["quality"])
        <= 1
    )


def test_removes_near_duplicates(steps):
    fingerprints = dict(
        enumerate(brute.simhash(row.text) for row in steps["quality_rules"])
    )
    assert len(steps["simhash_near_dedup"]) == len(
        set(brute.connected_components(fingerprints, 4).values())
    )


def test_substring_dedup_updates_text_and_char_count(steps):
    before, after = (
        sorted(steps[name]) for name in ("simhash_near_dedup", "substring_dedup")
    )
    assert [brute.words(row.text) for row in after] == brute.remove_duplicate_ngrams(
        (row.text for row in before), 20
    )
    changed = [(old, new) for old, new in zip(before, after) if old != new]
    assert changed
    for old, new in changed:
        assert new.asDict() == {
            **old.asDict(),
            "text": new.text,
            "n_chars": len(new.text),
        }


def test_run_packs_retained_documents(spark, corpus_folder, steps):
    chunks = corpus_pipeline.run(spark, corpus_folder).collect()
    assert sorted(row[:5] for row in chunks) == sorted(
        row[:5] for row in steps["best_fit_packing"]
    )
    assert {row.doc_id for row in chunks} == {
        row.doc_id for row in steps["substring_dedup"]
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus_folder, tmp_path, monkeypatch
):
    input_counts = []

    def halve_rows(_, docs, __):
        input_counts.append(docs.count())
        return docs.limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    next(corpus_pipeline.run_stages(spark, corpus_folder, str(tmp_path)))
    results = dict(corpus_pipeline.run_stages(spark, corpus_folder, str(tmp_path)))
    assert (
        input_counts == [input_counts[0], input_counts[0] // 2]
        and results["second"].count() == input_counts[0] // 4
    )
    assert (
        results["second"].columns
        == read_corpus_table(spark, corpus_folder, "documents").columns
    )


def test_all_stages_handle_empty_input(spark, corpus_folder):
    docs = read_corpus_table(spark, corpus_folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus_folder).collect() == []
