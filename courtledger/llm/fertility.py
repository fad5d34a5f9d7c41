"""Text quality rules based on word counts, repetition and tokenizer fertility under public vocabularies.

Tokenizers are trained on prose. Menus, all-caps text, symbols and mojibake split into short tokens or raw bytes,
while templates and keyword stuffing use few distinct tokens. Typical values depend on language and script, and entropy
also grows with length, so thresholds are relative to the medians of each (language, script, length bucket) group.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import (
    Words,
    to_bytes_list,
    get_byte_buffers,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    value_counts,
)
from courtledger.llm.frames import sanitize_text, with_struct_fields
from courtledger.llm.vocabularies import (
    piece_encoder,
    piece_model,
    rank_encoder,
    worker_memo,
)
from courtledger.operators.joins import lookup_join
from courtledger.operators.layout import unique_column_name
from courtledger.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
# A letter's script is the first word of its Unicode name. Unlisted scripts count as "other".
SCRIPTS = "latin cyrillic greek arabic hebrew devanagari bengali tamil thai hangul cjk hiragana katakana other".split()
QUALITY_METRICS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "script": "string",
    "n_pieces": "long",
    "chars_per_token": "double",
    "chars_per_piece": "double",
    "byte_fallback_share": "double",
    "token_entropy": "double",
}
_BOUNDED_METRICS = (
    "chars_per_token",
    "chars_per_piece",
    "byte_fallback_share",
    "token_entropy",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Token length and entropy are ratios to the median; byte fallback is an offset above it."""

    min_words: int = 50
    max_repeat_percent: int = 50
    chars_per_token: tuple[float, float] = (0.83, 1.6)
    chars_per_piece: tuple[float, float] = (0.75, 1.6)
    min_entropy: float = 0.92
    max_extra_fallback: float = 0.1

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def with_text_metrics(
    docs: DataFrame, ranks_path: str, pieces_path: str, text_col: str = "text"
) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns, computed over each full text. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words. ``n_symbols``: occurrences of characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated word trigram, including its first occurrence.
    - ``script``: the ``SCRIPTS`` entry with the most letters (first listed on ties), or null if there are no letters.
    - ``chars_per_token``: ``word_chars`` per token of the byte-level vocabulary at ``ranks_path``.
    - ``n_pieces``, ``chars_per_piece``, ``byte_fallback_share`` and ``token_entropy`` (in bits): computed with the
      SentencePiece model at ``pieces_path``, which falls back to bytes for out-of-vocabulary characters.

    All numeric metrics are 0 for null or blank text. Rows are processed independently.
    """
    return_type = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in QUALITY_METRICS.items())}>"
    kernel = partial(_compute_metrics, ranks_path, pieces_path)
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, sanitize_text(text_col), kernel, return_type)
    )


def apply_quality_rules(
    df: DataFrame, rules: QualityRules = QualityRules(), lang: str | None = "lang"
) -> DataFrame:
    """Add ``base_failed``, the first rejection ``reason`` (or null) and ``kept`` to a DataFrame of text metrics.

    A text fails the base rules if it is too short or too repetitive. The remaining texts are compared with the medians
    of their group: same language, same script, and ``n_pieces`` rounding to the same power of two. Null is treated as
    a separate language, and ``lang=None`` omits language from the grouping key. Metrics are deduplicated first, so
    copies of one text cannot skew the medians. Thresholds are inclusive, and a text alone in its group passes them.
    """
    group_col = unique_column_name(df, "class")
    median_col = unique_column_name(df, "usual")
    group_key = F.struct(
        *([lang] if lang else []),
        "script",
        F.round(F.log2("n_pieces")).cast("int").alias("size"),
    )
    keyed_df = materialize(df, "zstd").withColumn(group_col, group_key)
    distinct_df = (
        keyed_df.filter(~rules.base_failed())
        .select(group_col, *_BOUNDED_METRICS)
        .distinct()
    )
    medians_df = distinct_df.groupBy(group_col).agg(
        F.struct(*(_median(c).alias(c) for c in _BOUNDED_METRICS)).alias(median_col)
    )

    median = F.col(median_col)
    token_ratio, piece_ratio = (
        F.try_divide(c, median[c]) for c in ("chars_per_token", "chars_per_piece")
    )
    reason = (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(rules.base_failed(), "repetitive")
        .when(
            F.col("byte_fallback_share")
            > median["byte_fallback_share"] + rules.max_extra_fallback,
            "byte_fallback",
        )
        .when(
            (token_ratio < rules.chars_per_token[0])
            | (piece_ratio < rules.chars_per_piece[0]),
            "short_tokens",
        )
        .when(
            (token_ratio > rules.chars_per_token[1])
            | (piece_ratio > rules.chars_per_piece[1]),
            "long_tokens",
        )
        .when(
            F.col("token_entropy") < rules.min_entropy * median["token_entropy"],
            "low_entropy",
        )
    )
    joined_df = lookup_join(keyed_df, materialize(medians_df), [group_col])
    result_cols = {
        "base_failed": rules.base_failed(),
        "reason": reason,
        "kept": reason.isNull(),
    }
    return joined_df.withColumns(result_cols).drop(group_col, median_col)


def _median(col_name: str) -> Column:
    """Return the exact median after rounding to two decimals, which keeps the aggregation state a small histogram."""
    return F.median(F.round(col_name, 2))


def _compute_metrics(
    ranks_path: str, pieces_path: str, texts: pa.Array
) -> pa.StructArray:
    words, n_texts = Words.split(texts), len(texts)
    word_chars = words.total(pc.utf8_length(words.distinct).to_numpy())
    n_tokens = worker_memo(rank_encoder, ranks_path)(words).value_lengths().to_numpy()
    pieces = worker_memo(piece_encoder, pieces_path)(words)
    n_pieces = np.maximum(pieces.value_lengths().to_numpy(), 1)
    text_indices, piece_ids, counts = value_counts(pieces)
    probs = counts / n_pieces[text_indices]
    raw_texts = to_bytes_list(texts)
    columns = [
        words.counts,
        word_chars,
        np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
            np.int64,
        ),
        np.array([_count_duplicate_lines(text) for text in raw_texts], np.int64),
        _count_repeated_words(words),
        _detect_scripts(texts),
        pieces.value_lengths().cast(pa.int64()),
        word_chars / np.maximum(n_tokens, 1),
        word_chars / n_pieces,
        np.bincount(
            text_indices, probs * _byte_piece_mask(pieces_path)[piece_ids], n_texts
        ).astype(float),
        np.bincount(text_indices, probs * -np.log2(probs), n_texts).astype(float),
    ]
    return pa.StructArray.from_arrays(columns, list(QUALITY_METRICS))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(3)
    vocab_size = len(words.distinct)
    keys = words.owners[starts]
    for offset in range(3):
        # Re-encode the keys as dense ids if appending the next word would overflow 63 bits.
        if (int(keys.max(initial=0)) + 1) * vocab_size >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + words.codes[starts + offset]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[order[np.concatenate([duplicates, duplicates + 1])], None] + np.arange(3)
    ] = True
    return segment_sums(is_repeated, words.offsets)


def _detect_scripts(texts: pa.Array) -> pa.Array:
    code_points = np.frombuffer(
        get_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    non_ascii = np.flatnonzero(code_points > 127)
    distinct, inverse = np.unique(code_points[non_ascii], return_inverse=True)
    scripts = np.array(
        [_get_script_index(chr(code_point)) for code_point in distinct], np.int64
    )[inverse]
    letter_counts = np.zeros((len(texts), len(SCRIPTS) + 1), np.int64)
    np.add.at(
        letter_counts, (np.searchsorted(offsets, non_ascii, "right") - 1, scripts), 1
    )
    letter_counts[:, SCRIPTS.index("latin")] += segment_sums(
        (code_points | 32) - ord("a") < 26, offsets
    )
    letter_counts = letter_counts[:, : len(SCRIPTS)]
    return pa.array(SCRIPTS).take(
        pa.array(letter_counts.argmax(axis=1), mask=~letter_counts.any(axis=1))
    )


def _get_script_index(character: str) -> int:
    """Return the index of the character's script in ``SCRIPTS``, or ``len(SCRIPTS)`` if it is not a letter."""
    if not character.isalpha():
        return len(SCRIPTS)
    name = unicodedata.name(character, "").partition(" ")[0].lower()
    return SCRIPTS.index(name if name in SCRIPTS else "other")


@lru_cache(maxsize=1)
def _byte_piece_mask(pieces_path: str) -> np.ndarray:
    model = piece_model(pieces_path)
    return np.array([model.is_byte(piece_id) for piece_id in range(model.vocab_size())])
