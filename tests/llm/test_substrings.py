from __future__ import annotations

import random
from collections import Counter

import pytest

from courtledger.llm.reports import repeated_passages
from courtledger.llm.substrings import deduplicate_substrings, with_longest_repeat
from tests.compare import assert_same_table
from tests.llm import brute
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, stated, table


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts mixing overlapping spans of one source, random sequences over two words, and unique spans."""
    rng = random.Random(seed)
    source = generate_text(seed, 300).split()

    def generate_span() -> list[str]:
        start = rng.randrange(300)
        length = rng.randint(1, 45)
        unique_span = generate_text(rng.getrandbits(30), length).split()
        return rng.choice(
            [source[start : start + length], rng.choices("aaab", k=length), unique_span]
        )

    return [
        " ".join(word for _ in range(rng.randint(0, 5)) for word in generate_span())
        for _ in range(80)
    ]


def test_report_matches_reference_sql(spark, corpus_folder):
    assert_same_table(
        repeated_passages(spark, corpus_folder).toArrow(),
        stated(corpus_folder, "repeated_passages"),
    )


@pytest.mark.parametrize(("window", "first_length"), [(20, 5), (13, 3)])
def test_dedup_with_small_blocks_matches_brute_force(spark, window, first_length):
    texts = generate_overlapping_texts(window)
    shuffled_df = documents(spark, texts).repartition(3, "text")
    deduped = (
        deduplicate_substrings(shuffled_df, window, first_length, block_bytes=900)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute.remove_duplicate_ngrams(texts, window)
    assert [row.text for row in deduped] == [" ".join(words) for words in expected]
    assert [row.n_removed for row in deduped] == [
        len(text.split()) - len(words) for text, words in zip(texts, expected)
    ]


def test_words_in_overlapping_removed_spans_are_counted_once(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(span) for span in (words[:26], words[23:50], words)]
    last_row = (
        deduplicate_substrings(documents(spark, texts)).filter("doc_id = 2").first()
    )
    assert (last_row.n_removed, last_row.text.split()) == (50, words[50:])


def test_handles_whitespace_edge_case_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c first"),
        (5, "Title\n\na  b\tc\nend of\nit "),
        (-3, " a b c "),
        (7, "x y z"),
        (7, "x y z"),
        (8, None),
        (9, "A b c"),
    ]
    ddl = "doc_id int, text string, _row int, n_removed string"
    docs = table(spark, [(*row, i, "x") for i, row in enumerate(rows)], ddl)
    deduped = deduplicate_substrings(docs, window=3).orderBy("_row").collect()
    assert [row.text for row in deduped] == [
        "first",
        "Title\n\nend of\nit",
        " a b c ",
        "x y z",
        "",
        None,
        "A b c",
    ]
    assert [row.n_removed for row in deduped] == [3, 3, 0, 0, 3, 0, 0]
    assert [tuple(span) for span in deduped[1].removed_spans] == [(1, 3)]


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], ["too short", generate_text(1, 50)]],
    ids=["empty", "blank", "unique"],
)
def test_texts_without_duplicates_are_unchanged(spark, texts):
    assert (
        collect_by_doc_id(deduplicate_substrings(documents(spark, texts)), "text")
        == texts
    )


def test_ngram_length_doubles_until_no_repeats_remain(spark):
    texts = [
        *generate_overlapping_texts(1),
        generate_text(-1, 70),
        generate_text(-1, 90),
        None,
    ]
    expected = [0] * len(texts)
    for length in (16, 32, 64, 128):
        doc_ngrams = [brute.ngrams(brute.words(text), length) for text in texts]
        counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
        expected = [
            length if any(counts[g] > 1 for g in ngrams) else prev
            for ngrams, prev in zip(doc_ngrams, expected)
        ]
    result_df = with_longest_repeat(
        documents(spark, texts), first_length=16, block_bytes=4000
    )
    assert (
        collect_by_doc_id(result_df, "repeat_words") == expected and max(expected) == 64
    )
