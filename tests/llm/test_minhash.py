from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtledger.llm.minhash import MinHasher, fingerprint_to_hex
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    table,
)


def compute_similarities(spark, hasher: MinHasher, pairs: list[tuple]) -> np.ndarray:
    df = table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    return np.array(
        collect_by_doc_id(
            df.withColumn("near", hasher.likeness(*map(hasher.fingerprint, "ab"))),
            "near",
        )
    )


@pytest.mark.parametrize(
    ("hasher", "n_words"),
    [(MinHasher(), 1500), (MinHasher(), 14), (MinHasher(512, 1), 200)],
)
def test_similarity_is_unbiased_jaccard_estimate(spark, hasher, n_words):
    pairs = []
    for seed in range(60):
        shared = generate_text(seed, n_words)
        pairs.append(
            (
                shared,
                f"{shared} {generate_text(-seed - 100, n_words * (1 + seed % 6) // 4)}",
            )
        )
    errors = compute_similarities(spark, hasher, pairs) - [
        brute.jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.15


def test_short_unrelated_texts_have_low_similarity(spark):
    similarities = compute_similarities(
        spark,
        MinHasher(),
        [(f"left{n}", f"right{n}") for n in range(60)] + [(None, "word")],
    )
    assert similarities.min() == 0 and similarities.max() < 0.08


def test_identical_shingle_sets_have_similarity_one(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " \n"),
        ("a  b\tc", "a b c "),
        ("a " * 6, "a " * 60),
    ]
    assert (compute_similarities(spark, MinHasher(), pairs) == 1).all()


def test_fingerprints_are_bit_packed_without_python_udfs(spark):
    hasher = MinHasher(bins=64, bits=2)
    docs = documents(spark, EDGE_CASE_TEXTS[:6]).withColumn(
        "fingerprint", F.lit("replaced")
    )
    hex_df = docs.withColumn(
        "fingerprint", fingerprint_to_hex(hasher.fingerprint("text"))
    )
    assert {
        len(bytes.fromhex(digits))
        for digits in collect_by_doc_id(hex_df, "fingerprint")
    } == {16}
    assert not uses_python_udf(hex_df) and hex_df.limit(0).collect() == []
    null_fingerprint = F.lit(None).cast("array<long>")
    assert (
        docs.select(
            hasher.likeness(null_fingerprint, hasher.fingerprint("text"))
        ).first()[0]
        is None
    )


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHasher(**settings)
