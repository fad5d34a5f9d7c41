"""Find and remove duplicate substrings across a corpus using prefix doubling.

A window of words can only repeat if all of its sub-windows do. Short windows are therefore checked first, and only the
spans in which they repeat advance to windows twice as long (Karp, Miller and Rosenberg, 1972).

Texts are hash-partitioned once into blocks of a few megabytes, where their spans stay. At each level a block sends each
distinct window once, as a packed hash, to the bucket that owns the hash, and receives a one-bit flag in return. Even a
passage shared by a third of all documents reaches its bucket only once per block, and windows are never exploded into
rows. Pruning levels send four bytes per window. The final level compares 96 bits within a bucket of fewer than a
million windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import (
    Words,
    to_binary_array,
    to_bytes_list,
    get_byte_buffers,
    hash_strings,
    lengths_to_offsets,
    run_start_mask,
)
from courtledger.llm.frames import bind, materialize_with_row_ids, sanitize_text
from courtledger.operators.joins import is_small, union_all
from courtledger.operators.layout import unique_column_name
from courtledger.session import session_settings, add_package_to_worker_path
from courtledger.sources.workspace import materialize_by

BLOCK_BYTES = 4 * 1024**2

# Per-window record layouts for pruning candidates, confirming duplicates and identifying the first occurrence.
_CANDIDATE_DTYPE = np.dtype([("key", "<u4")])
_REPEAT_DTYPE = np.dtype([*_CANDIDATE_DTYPE.descr, ("check", "<u8")])
_OCCURRENCE_DTYPE = np.dtype([*_REPEAT_DTYPE.descr, ("id", "<i8"), ("row", "<i8")])

_SPAN_SCHEMA = "block long, id long, row long, start long, n_words long, text string"
# Odd multipliers for two independent hashes, from the finalisers of SplitMix64 and MurmurHash3.
_KEY_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_CHECK_HASH_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
_TEXT_BATCH_SIZE = 512


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    first_length: int = 5,
    text_col: str = "text",
    doc_id_col: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by integer document id, then by start position. Windows are matched against the original
    input, before any removal. Words are split on ASCII whitespace and compared exactly. Whitespace between the
    remaining words is preserved, and ``removed_spans`` (``start`` and ``length``, in words) and ``n_removed`` are
    added. Doubling stops when no candidates remain, or at ``window``, since any longer duplicate is already covered
    by its windows.

    All rows are preserved, and text with nothing removed is unchanged, including nulls. Null ids sort last. Ties on
    id are broken by input order, so words are removed from the second of two duplicate rows.
    """
    add_package_to_worker_path(docs.sparkSession)
    materialized, row_id_col = materialize_with_row_ids(docs)
    spans = _build_initial_spans(
        materialized, row_id_col, text_col, doc_id_col, block_bytes
    )
    lengths = _doubling_lengths(first_length, window)
    for length, next_length in zip(lengths, [*lengths[1:], None]):
        record_dtype = _CANDIDATE_DTYPE if next_length else _OCCURRENCE_DTYPE
        spans = _find_flagged_spans(
            spans, length, record_dtype, next_length, block_bytes
        )

    spans_col = unique_column_name(materialized, "spans")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", F.col("n_words").alias("length")))
    )
    spans_by_row = spans.groupBy(F.col("row").alias(row_id_col)).agg(
        _trim_overlapping_spans(sorted_spans).alias(spans_col)
    )
    has_duplicates = F.col(spans_col).isNotNull()
    deduplicated_text = F.arrow_udf(_remove_spans, "string")(
        F.when(has_duplicates, sanitize_text(text_col)), spans_col
    )
    removed_spans = F.coalesce(spans_col, F.array())
    output_cols = {
        text_col: F.coalesce(deduplicated_text, text_col),
        "removed_spans": removed_spans,
        "n_removed": _total_length(removed_spans),
    }
    # Aggregated spans are smaller than their source rows, so the size of `spans` bounds the broadcast.
    spans_by_row = F.broadcast(spans_by_row) if is_small(spans) else spans_by_row
    return (
        materialized.join(spans_by_row, row_id_col, "left")
        .withColumns(output_cols)
        .drop(row_id_col, spans_col)
    )


def with_longest_repeat(
    docs: DataFrame,
    first_length: int = 8,
    text_col: str = "text",
    doc_id_col: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``repeat_words``, the longest window length that repeats, doubling from ``first_length`` words.

    Doubling continues until no candidates remain. The value is 0 if no window of the text repeats, and otherwise more
    than half the length of its longest repeated passage. First occurrences and duplicate rows both count.
    """
    add_package_to_worker_path(docs.sparkSession)
    materialized, row_id_col = materialize_with_row_ids(docs)
    spans = _build_initial_spans(
        materialized, row_id_col, text_col, doc_id_col, block_bytes
    )
    length = first_length
    level_results = [spans.select("row", F.lit(0).cast("long").alias("length"))]
    while not spans.isEmpty():
        repeated_spans = _find_flagged_spans(
            spans, length, _REPEAT_DTYPE, length, block_bytes
        )
        level_results.append(
            repeated_spans.select("row", F.lit(length).alias("length"))
        )
        length *= 2
        spans = repeated_spans.filter(F.col("n_words") >= length)
    max_lengths = (
        union_all(level_results)
        .groupBy(F.col("row").alias(row_id_col))
        .agg(F.max("length").alias("repeat_words"))
    )
    return (
        materialized.drop("repeat_words")
        .join(max_lengths, row_id_col, "left")
        .drop(row_id_col)
    )


def _doubling_lengths(first_length: int, window: int) -> list[int]:
    """Return lengths that roughly double up to ``window``, with no intermediate length below ``first_length``."""
    if min(first_length, window) < 1:
        raise ValueError("A window needs at least one word")
    half = -(-window // 2)
    return (
        [*_doubling_lengths(first_length, half), window]
        if first_length <= half < window
        else [window]
    )


def _build_initial_spans(
    materialized: DataFrame,
    row_id_col: str,
    text_col: str,
    doc_id_col: str,
    block_bytes: int,
) -> DataFrame:
    num_blocks = max(_estimate_partition_count(materialized, text_col, block_bytes), 1)
    max_id = F.lit(np.iinfo(np.int64).max)
    return materialized.select(
        F.pmod(F.xxhash64(row_id_col), F.lit(num_blocks)).alias("block"),
        F.coalesce(F.col(doc_id_col).cast("long"), max_id).alias("id"),
        F.col(row_id_col).alias("row"),
        F.lit(0).cast("long").alias("start"),
        F.lit(None).cast("long").alias("n_words"),
        sanitize_text(text_col).alias("text"),
    )


def _estimate_partition_count(
    df: DataFrame, text_col: str, partition_bytes: int
) -> int:
    return -(
        -(df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // partition_bytes
    )


def _find_flagged_spans(
    spans: DataFrame,
    length: int,
    record_dtype: np.dtype,
    next_length: int | None,
    block_bytes: int,
) -> DataFrame:
    """Run one doubling level and materialize the spans covered by runs of flagged windows."""
    level = _DoublingLevel(
        length,
        record_dtype,
        next_length,
        buckets=_estimate_partition_count(spans, "text", block_bytes),
    )
    if not level.buckets:
        return spans.limit(0)

    # Spark inspects a function's signature to choose its arguments and miscounts them for bound methods, so wrap them.
    def build_requests(block: pa.Table) -> pa.Table:
        return level.ask(block)

    def flag_duplicates(bucket: pa.Table) -> pa.Table:
        return level.answer(bucket)

    def extract_spans(block: pa.Table, responses: pa.Table) -> pa.Table:
        return level.keep(block, responses)

    blocks = spans.groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "bucket long, sender long, records binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        flag_duplicates, "bucket long, sender long, n long, flags binary"
    )
    flagged_spans = blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        extract_spans, _SPAN_SCHEMA
    )
    # Only the materialized result is reused, so each level's shuffle files can be deleted before the next level starts.
    with session_settings(
        flagged_spans.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_by(
            flagged_spans, ["block"], grouped=True, compression="zstd"
        )


@dataclass(frozen=True)
class _Windows:
    """A block's windows in corpus order. ``order`` groups equal windows and ``heads`` marks each group's start."""

    stretches: pa.Table
    words: Words
    starts: np.ndarray
    hashes: tuple[np.ndarray, ...]
    order: np.ndarray
    heads: np.ndarray


@dataclass(frozen=True)
class _DoublingLevel:
    """The three stages of a doubling level. Spans retain their text if ``following``, the next length, is set."""

    length: int
    record: np.dtype
    following: int | None
    buckets: int

    def ask(self, block: pa.Table) -> pa.Table:
        """Build one request row per bucket, with a record for each distinct window in the block that hashes to it."""
        windows = self._windows(block)
        distinct_indices = windows.order[windows.heads]
        records = np.empty(len(distinct_indices), self.record)
        for name, values in zip(self.record.names, windows.hashes):
            records[name] = values[distinct_indices]
        for name in self.record.names[2:]:
            records[name] = windows.stretches[name].to_numpy()[
                windows.words.owners[windows.starts[distinct_indices]]
            ]
        bucket_ids = (windows.hashes[0][distinct_indices] >> 32).astype(np.int64)
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        senders = np.full(len(bucket_starts), block["block"][0].as_py())
        packed = to_binary_array(records, np.append(bucket_starts, len(records)))
        return pa.table(
            {"bucket": bucket_ids[bucket_starts], "sender": senders, "records": packed}
        )

    def answer(self, bucket: pa.Table) -> pa.Table:
        """Flag each record whose window also occurs in another block (for occurrence records, only if earlier)."""
        data, offsets = get_byte_buffers(bucket["records"].combine_chunks())
        records = data.view(self.record)
        order = _argsort_rows([records[name] for name in self.record.names])
        counts = np.diff(offsets) // records.itemsize
        bit_positions, byte_offsets = _bitmap_offsets(counts)
        flags = np.zeros(8 * byte_offsets[-1], bool)
        flags[bit_positions[order]] = self._flags(
            run_start_mask(*(records[name][order] for name in self.record.names[:2]))
        )
        packed = to_binary_array(np.packbits(flags), byte_offsets)
        return pa.table(
            {
                "bucket": bucket["bucket"],
                "sender": bucket["sender"],
                "n": counts,
                "flags": packed,
            }
        )

    def keep(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the spans covered by the block's flagged windows."""
        windows = self._windows(block)
        responses = responses.sort_by("bucket")
        words = windows.words
        bits = np.unpackbits(
            get_byte_buffers(responses["flags"].combine_chunks())[0]
        ).view(bool)
        cross_block_flags = bits[_bitmap_offsets(responses["n"].to_numpy())[0]]
        flagged = np.empty(len(windows.order), bool)
        flagged[windows.order] = (
            self._flags(windows.heads) | cross_block_flags[np.cumsum(windows.heads) - 1]
        )

        # Every window in a candidate span must be flagged. Final spans merge overlapping or adjacent windows.
        starts = windows.starts[flagged]
        max_gap = 1 if self.following else self.length
        is_span_start = run_start_mask(words.owners[starts]) | (
            np.diff(starts, prepend=0) > max_gap
        )
        span_starts = starts[is_span_start]
        span_lengths = (
            starts[np.roll(is_span_start, -1)] - starts[is_span_start] + self.length
        )
        meets_min_length = span_lengths >= (self.following or 0)
        span_starts = span_starts[meets_min_length]
        span_lengths = span_lengths[meets_min_length]

        parent_indices = words.owners[span_starts]
        parent_cols = {
            name: windows.stretches[name].to_numpy()[parent_indices]
            for name in ("block", "id", "row", "start")
        }
        starts_in_doc = (
            parent_cols["start"] + span_starts - words.offsets[parent_indices]
        )
        texts = (
            _join_words(words, span_starts, span_lengths)
            if self.following
            else pa.nulls(len(span_starts), pa.string())
        )
        return pa.table(
            {
                **parent_cols,
                "start": starts_in_doc,
                "n_words": span_lengths,
                "text": texts,
            }
        )

    def _windows(self, block: pa.Table) -> _Windows:
        spans = block.sort_by([(name, "ascending") for name in ("id", "row", "start")])
        words = Words.split(spans["text"].combine_chunks())
        starts = words.window_starts(self.length)
        word_hashes = hash_strings(words.distinct)[words.codes]
        key_hashes = _compute_window_hashes(
            word_hashes, self.length, _KEY_HASH_MULTIPLIERS
        )[starts]
        # The upper 32 bits of a key are its bucket id, so only the lower 32 bits need to be shuffled.
        hashes = [
            ((key_hashes >> 32) * self.buckets >> 32) << 32 | key_hashes & 0xFFFFFFFF
        ]
        if self.record != _CANDIDATE_DTYPE:
            hashes.append(
                _compute_window_hashes(
                    word_hashes, self.length, _CHECK_HASH_MULTIPLIERS
                )[starts]
            )
        order = _argsort_rows(hashes)
        return _Windows(
            spans,
            words,
            starts,
            tuple(hashes),
            order,
            run_start_mask(*(values[order] for values in hashes)),
        )

    def _flags(self, is_run_start: np.ndarray) -> np.ndarray:
        """Flag windows in runs of two or more equal windows, excluding each run's first for occurrence records."""
        return (
            ~is_run_start
            if self.record == _OCCURRENCE_DTYPE
            else ~(is_run_start & np.roll(is_run_start, -1))
        )


def _bitmap_offsets(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flag's bit position and each bitmap's byte offset, for byte-aligned bitmaps of ``counts`` flags."""
    flag_offsets = lengths_to_offsets(counts)
    byte_offsets = lengths_to_offsets(-(-counts // 8))
    return (
        np.arange(flag_offsets[-1])
        + np.repeat((8 * byte_offsets - flag_offsets)[:-1], counts),
        byte_offsets,
    )


def _argsort_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return the indices that sort the rows. Stable for multiple columns; for one, no caller relies on tie order."""
    return np.argsort(columns[0]) if len(columns) == 1 else np.lexsort(columns[::-1])


def _compute_window_hashes(
    hashes: np.ndarray, length: int, multipliers: tuple[int, int]
) -> np.ndarray:
    """Hash each sliding window of ``length`` words by repeatedly combining the hashes of two shorter windows."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = hashes[:-step] * np.uint64(multipliers[0]) + hashes[step:]
        hashes ^= hashes >> 32
        hashes *= np.uint64(multipliers[1])
        hashes ^= hashes >> 29
        current_length += step
    return hashes


def _join_words(
    words: Words, span_starts: np.ndarray, span_lengths: np.ndarray
) -> pa.Array:
    offsets = lengths_to_offsets(span_lengths)
    word_indices = np.arange(offsets[-1]) + np.repeat(
        span_starts - offsets[:-1], span_lengths
    )
    span_words = words.distinct.cast(pa.string()).take(words.codes[word_indices])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), span_words), " "
    )


def _trim_overlapping_spans(spans: Column) -> Column:
    """Make sorted spans disjoint. Consecutive spans can overlap, but neither contains the other."""

    def trim(sorted_spans: Column) -> Column:
        def truncate_at_next_span(span: Column, index: Column) -> Column:
            return span.withField(
                "length",
                F.least(
                    span["length"],
                    F.get(sorted_spans, index + 1)["start"] - span["start"],
                ),
            )

        return F.transform(sorted_spans, truncate_at_next_span)

    return bind(spans, trim)


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span["length"]
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def remove_words(text: bytes, spans: list[dict]) -> bytes:
        words = _WORD_AND_SPACE_PATTERN.findall(text)
        for span in spans:
            words[span["start"] : span["start"] + span["length"]] = [b""] * span[
                "length"
            ]
        return b"".join(words).rstrip()

    for texts, spans in batches:
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch_slice = slice(start, start + _TEXT_BATCH_SIZE)
            pairs = zip(
                to_bytes_list(texts[batch_slice]), spans[batch_slice].to_pylist()
            )
            yield pa.array(
                [
                    doc_spans and remove_words(text, doc_spans)
                    for text, doc_spans in pairs
                ],
                pa.string(),
            )
