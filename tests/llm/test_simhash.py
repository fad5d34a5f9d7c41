from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from courtledger.llm.reports import simhash_components
from courtledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    with_components,
    with_simhash,
)
from tests.llm import brute
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, table


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return bits ^ sum(1 << position for position in rng.sample(range(64), count))


def create_fingerprint_df(spark, fingerprints: list[int]):
    signed = (bits - (bits >> 63 << 64) for bits in fingerprints)
    return table(spark, enumerate(signed), "doc_id long, fingerprint long")


def test_report_matches_brute_force(spark, corpus_folder, corpus_texts):
    fingerprints = {
        doc_id: brute.simhash(text) for doc_id, text in corpus_texts.items()
    }
    component_ids = brute.connected_components(fingerprints, 4)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert (
        sorted(map(tuple, simhash_components(spark, corpus_folder).collect()))
        == expected
    )


@pytest.mark.parametrize(("distance", "bucket_limit"), [(4, 1024), (4, 40), (1, 40)])
def test_components_match_brute_force_for_chains_and_oversized_buckets(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(5), [0, 0, 2**64 - 1]
    for _ in range(200):
        bits = rng.getrandbits(64)
        fingerprints += [
            bits,
            flip_random_bits(rng, bits, rng.choice([distance, distance + 1])),
        ]
    for _ in range(30):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], distance))
    fingerprints += [
        flip_random_bits(rng, 2**63 + 12345, rng.randint(2, 6)) for _ in range(120)
    ]
    fingerprints += [rng.getrandbits(38) for _ in range(100)]
    result_df = with_components(
        create_fingerprint_df(spark, fingerprints), distance, bucket_limit=bucket_limit
    )
    component_ids = brute.connected_components(dict(enumerate(fingerprints)), distance)
    assert collect_by_doc_id(result_df, "component_id") == [
        component_ids[i] for i in range(len(fingerprints))
    ]


def test_edge_count_is_bounded_for_dense_cluster(spark):
    fingerprints = [1 << a | 1 << b for a in range(64) for b in range(a)]
    assert find_near_duplicate_edges(
        create_fingerprint_df(spark, fingerprints), 4, bucket_limit=4096
    ).count() < 5 * len(fingerprints)


def test_keeps_one_unmodified_row_per_component(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 80)
    rows = [
        (9, long_text),
        (4, long_text.upper() + " end"),
        (None, long_text),
        (7, other_text),
        (7, other_text),
        (None, None),
        (None, " "),
    ]
    ddl = "doc_id long, text string, id int, doc string"
    docs = table(spark, [(*row, i, "x") for i, row in enumerate(rows)], ddl)
    deduped_df = drop_near_duplicates(docs.withColumn("fingerprint", F.lit("own")))
    assert sorted(row[2:] for row in deduped_df.collect()) == [
        (1, "x", "own"),
        (3, "x", "own"),
        (5, "x", "own"),
    ]


def test_handles_null_ids_null_fingerprints_and_empty_input(spark):
    rows = [
        (None, 1, "x"),
        (8, 3, "x"),
        (None, -1, "x"),
        (6, None, "x"),
        (5, None, "x"),
    ]
    result_df = with_components(
        table(spark, rows, "doc_id long, fingerprint long, component_id string")
    )
    assert {row.fingerprint: row.component_id for row in result_df.collect()} == {
        1: 8,
        3: 8,
        -1: None,
        None: 5,
    }
    assert with_components(with_simhash(documents(spark, []))).collect() == []
