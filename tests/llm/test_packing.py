from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtledger.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_slots,
)
from courtledger.llm.reports import packing_layout
from courtledger.llm.vocabularies import tokenize_texts, vocabulary_path
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, table

TOKENIZER_FILE = "byte_bpe_50k.json"


def get_reference_token_ids(
    texts, tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_contiguous_sequence_lengths(chunks) -> list[int]:
    sequence_lengths: Counter[int] = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert sequence_lengths[chunk.sequence_id] == chunk.offset
        sequence_lengths[chunk.sequence_id] += chunk.length
    return sorted(sequence_lengths.values())


def test_report_covers_each_token_once_and_matches_best_fit(
    spark, corpus_folder, corpus_texts
):
    chunks = packing_layout(spark, corpus_folder).orderBy("piece").collect()
    chunks_by_doc = defaultdict(list)
    for chunk in chunks:
        chunks_by_doc[chunk.doc_id].append(chunk[1:5])
    for doc_id, ids in zip(
        corpus_texts, get_reference_token_ids(corpus_texts.values())
    ):
        ids = np.array([*ids, 2], "<u4")
        bounds = [
            (max(end - 1024, 0), end) for end in reversed(range(len(ids), 0, -1024))
        ]
        assert chunks_by_doc[doc_id] == [
            (n, a, b - a, zlib.crc32(ids[a:b].tobytes()))
            for n, (a, b) in enumerate(bounds)
        ]
    assert get_contiguous_sequence_lengths(chunks) == brute.best_fit_sequence_lengths(
        (chunk.length for chunk in chunks), 1024
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_matches_brute_force_best_fit(histogram):
    sequence_lengths: Counter[int] = Counter()
    for slots in plan_slots(histogram, 24):
        for i in range(slots.count):
            sequence_id = slots.first_sequence + i // slots.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == slots.offset + i % slots.per_sequence * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
    assert sorted(sequence_lengths.values()) == brute.best_fit_sequence_lengths(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_a_trillion_chunks():
    histogram = {length: 10**9 + length**3 for length in range(1, 1025)}
    plan = plan_slots(histogram, 1024)
    assert len(plan) < 5000 and sum(slots.count for slots in plan) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-2]]
    assert tokenize_texts(
        vocabulary_path(name), pa.array(texts)
    ).to_pylist() == get_reference_token_ids(texts, name)


def test_assembled_sequences_preserve_document_tokens(spark):
    rows = [
        (1, "one two three four five six seven", "x"),
        (None, None, "x"),
        (2, "a b", "x"),
        (2, "a b", "x"),
    ]
    docs = table(spark, rows, "doc_id long, text string, length string")
    sequences = assemble_sequences(
        pack_chunks(chunk_documents(docs, vocabulary_path(TOKENIZER_FILE), 5, 2), 5)
    ).collect()
    chunks = [
        tuple(chunk)
        for row in sequences
        for chunk in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    long_ids, _, short_ids, _ = (
        [*ids, 2] for ids in get_reference_token_ids(row[1] for row in rows)
    )
    assert sorted(chunks) == sorted(
        map(tuple, [long_ids[:3], long_ids[3:], [2], short_ids, short_ids])
    )
    assert len(sequences) == 4


def test_handles_invalid_lengths_and_empty_input(spark):
    chunks_df = table(
        spark, [(None, "x"), (0, "x"), (-1, "x"), (4, "x")], "length int, _rank string"
    )
    packed = pack_chunks(chunks_df, 4).orderBy("length").collect()
    assert [row[1:] for row in packed] == [("x", None, None)] * 3 + [("x", 0, 0)]
    with pytest.raises(ValueError, match="longer than 3"):
        pack_chunks(chunks_df, 3)
    empty_df = chunk_documents(
        table(spark, [], "text string"), vocabulary_path(TOKENIZER_FILE), 4, 2
    )
    assert pack_chunks(empty_df, 4).collect() == []
