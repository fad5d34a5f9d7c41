from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken

from courtledger.llm.fertility import apply_quality_rules
from courtledger.llm.reports import quality_verdicts, with_quality_metrics
from courtledger.llm.vocabularies import SPLIT_PATTERN, read_ranks, vocabulary_path
from tests.llm import brute
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, table


def test_report_matches_brute_force(spark, corpus_folder, corpus_texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = quality_verdicts(spark, corpus_folder).orderBy("doc_id").collect()
    for row, text in zip(rows, corpus_texts.values(), strict=True):
        counts, words = brute.compute_text_counts(text), brute.words(text)
        assert counts.items() <= row.asDict().items()
        assert row.base_failed == (
            len(words) < 50 or 2 * counts["n_repeat_words"] > len(words)
        )
        assert not (row.base_failed and row.kept)

        pieces = Counter(piece for word in words for piece in model.encode(word))
        probs = {piece: count / pieces.total() for piece, count in pieces.items()}
        n_tokens = sum(len(encoding.encode_ordinary(" " + word)) for word in words)
        assert row.chars_per_token == pytest.approx(
            counts["word_chars"] / max(n_tokens, 1)
        )
        assert row.chars_per_piece == pytest.approx(
            counts["word_chars"] / max(pieces.total(), 1)
        )
        assert row.byte_fallback_share == pytest.approx(
            sum(probs[piece] for piece in probs if model.is_byte(piece))
        )
        assert row.token_entropy == pytest.approx(
            -sum(prob * math.log2(prob) for prob in probs.values())
        )


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_folder):
    labels = pq.read_table(f"{sample_folder}/labels.parquet")
    result = (
        quality_verdicts(spark, sample_folder)
        .filter("NOT base_failed")
        .toArrow()
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        zip(result["quality"].to_pylist(), result["kept"].to_pylist())
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]


def test_thresholds_reject_outliers_and_are_unaffected_by_duplicates(spark):
    # Synthetic metrics: typical documents, many duplicates of one low-quality text, and an outlier for each threshold.
    metrics = [(1, 4 + n / 100, 3.0, 0.0, 7.0) for n in range(9)] + [
        (1, 2.0, 3.0, 0.0, 7.0)
    ] * 30
    metrics += [
        (1, 4.0, 6.0, 0.0, 7.0),
        (1, 4.0, 3.0, 0.3, 7.0),
        (1, 4.0, 3.0, 0.0, 5.0),
        (1, 4.0, 3.0, 0.1, 7.0),
    ]
    metrics += [(None, 1.0, 1.0, 0.9, 4.0)]
    ddl = "doc_id long, lang int, chars_per_token double, chars_per_piece double, byte_fallback_share double"
    metrics_df = table(
        spark,
        [(i, *row) for i, row in enumerate(metrics)],
        f"{ddl}, token_entropy double",
    ).selectExpr(
        "*",
        "50 AS n_words",
        "25 AS n_repeat_words",
        "99 AS n_pieces",
        "'latin' AS script",
        "1 AS kept",
        "2 AS _class",
    )
    rejection_reasons = ["short_tokens"] * 30 + [
        "long_tokens",
        "byte_fallback",
        "low_entropy",
    ]
    result_df = apply_quality_rules(metrics_df)
    assert collect_by_doc_id(result_df, "reason") == [None] * 9 + rejection_reasons + [
        None,
        None,
    ]
    assert set(collect_by_doc_id(result_df, "_class")) == {2}


def test_detects_dominant_script(spark):
    texts = [
        "привет, world мир",
        "été 123",
        "日本語 ab",
        "ab вг",
        "12 ?! 🙂",
        None,
        "ሰላም",
    ]
    expected = ["cyrillic", "latin", "cjk", "latin", None, None, "other"]
    assert (
        collect_by_doc_id(with_quality_metrics(documents(spark, texts)), "script")
        == expected
    )


def test_handles_word_with_a_million_non_breaking_spaces(spark):
    metrics = (
        with_quality_metrics(documents(spark, ["\u00a0" * 1_100_000 + "a"]))
        .drop("text")
        .first()
    )
    assert (metrics.n_words, metrics.word_chars) == (
        1,
        1_100_001,
    ) and metrics.chars_per_token > 0


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1, 60)] * 2], ids=["empty", "null", "alone"]
)
def test_handles_too_few_rows_to_estimate_thresholds(spark, texts):
    result_df = apply_quality_rules(
        with_quality_metrics(documents(spark, texts)), lang=None
    )
    assert collect_by_doc_id(result_df, "kept") == [text is not None for text in texts]
