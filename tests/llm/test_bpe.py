from __future__ import annotations

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from courtledger.llm.batches import Words, to_str_list
from courtledger.llm.bpe import Vocabulary, decode_ids, encode_texts
from courtledger.llm.reports import token_round_trips
from courtledger.llm.vocabularies import (
    SPLIT_PATTERN,
    WordCache,
    read_ranks,
    vocabulary_path,
)
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, table

RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_matches_tiktoken_and_round_trips(spark, corpus_folder, corpus_texts):
    encoding = build_reference_encoding(read_ranks(vocabulary_path(RANKS_FILE)))
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = encoding.encode_ordinary(text or "")
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        )
    assert (
        sorted(map(tuple, token_round_trips(spark, corpus_folder).collect()))
        == expected
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_on_random_edge_case_characters(spark, name):
    rng = random.Random(3)
    path = vocabulary_path(name)
    alphabet = [
        *"   \n\n\t\r\x0b\x1c\x85\u00a0\u2009\u3000àÅ's1²٣.!日🙂\u0301",
        "'ll",
        "the",
        "ing",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3000)]
    encoding = build_reference_encoding(read_ranks(path))
    assert collect_by_doc_id(
        encode_texts(documents(spark, texts), path), "ids"
    ) == list(map(encoding.encode_ordinary, texts))


def test_pretokenization_matches_tiktoken_on_assigned_and_unassigned_code_points(spark):
    # The contraction is a single token after a letter or number, but is split after any other symbol.
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s ".join(characters[i : i + 500]) + "'s"
        for i in range(0, len(characters), 500)
    ]
    path = vocabulary_path(RANKS_FILE)
    encoding = build_reference_encoding(read_ranks(path))
    assert collect_by_doc_id(
        encode_texts(documents(spark, texts), path), "ids"
    ) == list(map(encoding.encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(4))
def test_rank_ties_merge_leftmost_pair_at_any_piece_length(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    pieces = [
        "".join(rng.choices("aab", k=length))
        for length in [*range(70), 255, 256, 257, 2048, 2049, 5001]
    ]
    expected = list(map(build_reference_encoding(ranks, ".+").encode_ordinary, pieces))
    assert Vocabulary(ranks).encode(pa.array(pieces)).to_pylist() == expected


def test_handles_custom_pattern_and_conflicting_column(spark, tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(
        b"".join(
            b"%b %d\n" % (base64.b64encode(t), r)
            for t, r in (BYTE_RANKS | {b"a ": 300}).items()
        )
    )
    docs = documents(spark, ["a a ", None]).withColumn("IDS", F.lit("replaced"))
    assert collect_by_doc_id(
        encode_texts(docs, str(path), pattern=r"\S+\s*"), "ids"
    ) == [[300, 300], []]
    assert decode_ids(encode_texts(docs.limit(0), str(path)), str(path)).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    df = table(
        spark,
        enumerate([None, [], [64, None], [64, -1], [64, 10**6], [127]]),
        "doc_id long, ids array<int>",
    )
    assert collect_by_doc_id(
        decode_ids(df, vocabulary_path(RANKS_FILE)), "decoded"
    ) == [None, b"", None, None, None, b"\xc3"]


def test_invalid_utf8_becomes_replacement_character(spark):
    path = vocabulary_path(RANKS_FILE)
    docs = spark.sql("SELECT 0 AS doc_id, string(X'61FF62') AS text")
    assert collect_by_doc_id(decode_ids(encode_texts(docs, path), path), "decoded") == [
        "a\ufffdb".encode()
    ]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="255 are missing"):
        Vocabulary({b"a": 0})


def test_cache_eviction_bounds_size_and_preserves_token_ids():
    cache = WordCache(
        lambda words: pa.array(
            [list(w.encode()) for w in to_str_list(words)], pa.list_(pa.int32())
        ),
        900,
    )
    for seed in range(10):
        text = generate_text(seed, 40)
        assert cache(Words.split(pa.array([text, ""]))).to_pylist() == [
            list(text.replace(" ", "").encode()),
            [],
        ]
    cache(Words.split(pa.array(["x" * 100_000])))
    cache(Words.split(pa.array([""])))
    assert cache.size <= 900
