from __future__ import annotations

import logging
import os
import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtledger.llm.line_quality import ChainBatch, fit_line_quality
from courtledger.llm.reports import quality_scores, read_corpus_table, toxicity_scores
from courtledger.llm.toxicity import fit_toxicity
from courtledger.llm.training import (
    sample_labelled_docs,
    load_model,
    minimize,
    save_model,
)
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, table

# (report, label column, number of folds, held-out fold)
REPORTS = [(toxicity_scores, "toxic", 5, 0), (quality_scores, "quality", 4, 2)]


def is_held_out(doc_id: int | None, n_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize(("report", "label", "folds", "fold"), REPORTS)
def test_held_out_accuracy(spark, sample_folder, report, label, folds, fold):
    scored = report(spark, sample_folder).toArrow()
    assert scored["held_out"].to_pylist() == [
        is_held_out(n, folds, fold) for n in scored["doc_id"].to_pylist()
    ]
    labels = pq.read_table(f"{sample_folder}/labels.parquet")
    held_out = scored.filter(scored["held_out"]).join(
        labels, "doc_id", join_type="inner"
    )
    assert (
        np.mean(held_out["predicted"].to_numpy() == held_out[label].to_numpy()) >= 0.95
    )


@pytest.mark.parametrize(("report", "label", "folds", "fold"), REPORTS)
def test_held_out_labels_do_not_leak(
    spark, corpus_folder, corpus_texts, tmp_path, report, label, folds, fold
):
    labels = pq.read_table(f"{corpus_folder}/labels.parquet")
    flipped_labels = labels.to_pylist()
    for row in flipped_labels:
        if is_held_out(row["doc_id"], folds, fold):
            row[label] = int(not row[label])
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_folder}/documents.parquet")
    scores = collect_by_doc_id(report(spark, corpus_folder), "score")
    assert collect_by_doc_id(report(spark, str(tmp_path)), "score") == scores
    assert len(scores) == len(corpus_texts) and all(0 <= score <= 1 for score in scores)


def test_toxicity_model_learns_pairwise_interactions(spark):
    # Each synthetic word is toxic in one pair and non-toxic in the other, so linear weights alone cannot fit the labels.
    pairs = list(product(["zorp", "blick"], ["quux", "wibble"])) * 60
    docs = documents(
        spark,
        [
            f"{first.title()}, {generate_text(i, 4)} {second}!"
            for i, (first, second) in enumerate(pairs)
        ],
    )
    toxic = np.array(
        [(first == "zorp") == (second == "quux") for first, second in pairs]
    )
    labels = table(spark, enumerate(toxic[:200].tolist()), "doc_id long, toxic boolean")

    def compute_accuracy(rank: int) -> float:
        scores = np.array(
            collect_by_doc_id(
                fit_toxicity(docs, labels, rank=rank).score(docs), "score"
            )
        )
        return np.mean((scores >= 0.5)[200:] == toxic[200:])

    assert compute_accuracy(rank=4) >= 0.95 and compute_accuracy(rank=0) <= 0.7


def test_toxicity_score_increases_with_term_frequency_and_decreases_with_length(spark):
    # Add a synthetic toxic term to every tenth document.
    toxic = np.arange(200) % 10 == 0
    docs = documents(
        spark,
        [
            generate_text(i, 30) + " zorp" * int(is_toxic)
            for i, is_toxic in enumerate(toxic)
        ],
    )
    model = fit_toxicity(
        docs, table(spark, enumerate(toxic.tolist()), "doc_id long, toxic boolean")
    )
    texts = [
        "x " * 30,
        "x " * 3000 + "zorp",
        "x " * 30 + "zorp",
        "x " * 30 + "zorp Zorps, zorping",
    ]
    non_toxic, long_text, single, repeated = collect_by_doc_id(
        model.score(documents(spark, texts)), "score"
    )
    assert non_toxic < long_text < single < repeated and non_toxic < 0.5 < single


def test_held_out_toxicity_recall_and_false_positive_rate(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_corpus_table(spark, folder, "labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_forward_backward_matches_exhaustive_enumeration():
    offsets = np.array([0, 1, 1, 7, 10])
    transition_weight = 1.3
    emissions = np.random.default_rng(0).normal(0, 2, 10)
    labellings = np.array(list(product([0, 1], repeat=10)))
    non_start_indices = np.setdiff1d(np.arange(10), offsets)
    agreements = (
        labellings[:, non_start_indices] == labellings[:, non_start_indices - 1]
    ).sum(axis=1)
    weights = np.exp(labellings @ emissions + transition_weight * agreements)
    posterior = ChainBatch(offsets).infer(emissions, transition_weight)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.agreements == pytest.approx(weights @ agreements / weights.sum())
    assert posterior.good == pytest.approx(weights @ labellings / weights.sum())


def test_document_score_is_length_weighted_mean_of_line_scores(spark, sample_folder):
    model = fit_line_quality(
        *(
            read_corpus_table(spark, sample_folder, name)
            for name in ("documents", "labels")
        )
    )
    clean = [
        ". ".join(generate_text(10 * line + n, 9).capitalize() for n in range(4)) + "."
        for line in range(6)
    ]
    noisy = [
        " ".join(word + "$%&" for word in generate_text(line, 12).split())
        for line in range(6)
    ]
    docs = documents(
        spark, ["\n".join(clean + [" "] + noisy), None, "\n \n"]
    ).withColumn("Score", F.lit("replaced"))
    mixed, *blank = model.score(docs).orderBy("doc_id").collect()
    assert [prob > 0.5 for prob in mixed.line_scores[:5] + mixed.line_scores[7:]] == [
        True
    ] * 5 + [False] * 5
    assert mixed.score == pytest.approx(
        np.average(mixed.line_scores, weights=[len(line) for line in clean + noisy])
    )
    assert [(row.score, row.line_scores) for row in blank] == [(0, [])] * 2


@pytest.mark.parametrize("fit", [fit_toxicity, fit_line_quality])
def test_save_and_load_preserves_scores(spark, corpus_folder, tmp_path, fit):
    docs, labels = (
        read_corpus_table(spark, corpus_folder, name)
        for name in ("documents", "labels")
    )
    model = fit(docs, labels)
    save_model(spark, model, str(tmp_path / "model.json"))
    loaded = load_model(spark, type(model), str(tmp_path / "model.json"))
    assert collect_by_doc_id(loaded.score(docs), "score") == collect_by_doc_id(
        model.score(docs), "score"
    )


def test_models_handle_empty_training_set(spark):
    docs = documents(spark, ["some text", None])
    labels = table(spark, [], "doc_id long, toxic int, quality int")
    toxicity_model = fit_toxicity(docs, labels)
    quality_model = fit_line_quality(docs.limit(0), labels)
    assert max(collect_by_doc_id(toxicity_model.score(docs), "score")) < 0.5
    assert collect_by_doc_id(quality_model.score(docs), "score") == [0.5, 0]
    assert (
        toxicity_model.score(docs.limit(0)).collect()
        == quality_model.score(docs.limit(0)).collect()
        == []
    )


def test_sampling_respects_limit_and_resolves_conflicting_labels(spark):
    docs = table(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")],
        "doc_id long, text string",
    )
    label_rows = [(1, 1), (1, 0), (2, 0), (2, 0), (2, 1), (3, None), (None, 1)]
    random.Random(0).shuffle(label_rows)
    labels = table(spark, label_rows, "doc_id long, toxic int")
    assert sorted(
        map(tuple, sample_labelled_docs(docs, labels, "toxic", 9).collect())
    ) == [(1, 1, "b"), (2, 0, "")]
    assert sample_labelled_docs(docs, labels, "toxic", 1).count() == 1


def test_minimize_converges_on_rosenbrock_or_logs_warning(caplog):
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    with caplog.at_level(logging.WARNING):
        assert minimize(
            rosenbrock, np.array([-1.2, 1]), 500, tolerance=1e-10
        ) == pytest.approx([1, 1], abs=1e-3)
        assert not caplog.records
        minimize(rosenbrock, np.array([-1.2, 1]), 3)
    assert "not converged" in caplog.text


def test_preconditioning_speeds_up_convergence():
    coefficients = np.logspace(0, 8, 50)

    def quadratic(point: np.ndarray) -> tuple[float, np.ndarray]:
        return coefficients @ point**2, 2 * coefficients * point

    assert (
        np.abs(minimize(quadratic, np.ones(50), 5, curvature=coefficients)).max() < 1e-6
    )
    assert np.abs(minimize(quadratic, np.ones(50), 5)).max() > 0.5
