"""Best-fit packing of tokenised documents into training sequences, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so best fit needs only their count (Krell et al., 2021). The plan's size
depends on the sequence length, not the corpus size. Each chunk is then assigned a slot by its rank within its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.llm.batches import (
    to_binary_array,
    get_list_buffers,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from courtledger.llm.frames import (
    long_array,
    materialize_with_row_ids,
    sanitize_text,
    with_struct_fields,
)
from courtledger.llm.key_ranges import sort_key, compute_key_ranges
from courtledger.llm.vocabularies import tokenize_texts
from courtledger.operators.layout import unique_column_name

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


class SlotAllocation(NamedTuple):
    """Slots for ``count`` equal-length chunks in consecutive sequences, ``per_sequence`` in each from ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text with one row per chunk of tokens: ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Documents are encoded with a ``tokenizers`` file and end with ``end_id``, so null or empty text yields only that id.
    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest are full.
    ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows produce duplicate chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    chunks = map_texts(
        docs.sparkSession,
        sanitize_text(text_col),
        partial(_tokenize_and_chunk, tokenizer_path, capacity, end_id),
        _CHUNKS_SCHEMA,
    )
    chunk_col = unique_column_name(docs, "piece")
    return with_struct_fields(
        docs.withColumn(chunk_col, F.explode(chunks)).drop(text_col), F.col(chunk_col)
    ).drop(chunk_col)


def pack_chunks(
    chunks: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` (0-based) and ``offset`` (contiguous from 0) using best-fit decreasing.

    Chunks of equal length are assigned slots in input order, and each duplicate row gets its own. Chunks whose length
    is null or below 1 use no capacity and get nulls. Raises ``ValueError`` if a chunk is longer than ``capacity``.
    """
    materialized, row_id_col = materialize_with_row_ids(chunks)
    # Clamp lengths so that the histogram stays bounded for any input.
    clamped_length = F.least(
        F.greatest(F.col(length_col).cast("long"), F.lit(0)), F.lit(capacity + 1)
    )
    histogram = dict(materialized.groupBy(clamped_length).agg(F.count("*")).collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity}; cut them first"
        )

    # Partition the window by key range rather than by length to avoid skew on the most common length.
    range_col, rank_col, allocation_col = (
        unique_column_name(materialized, prefix)
        for prefix in ("range", "rank", "slots")
    )
    ranges = compute_key_ranges(
        materialized, sort_key(clamped_length, row_id_col), F.lit(1)
    )
    global_rank = (
        ranges.rows_before(F.col(range_col))
        + F.row_number().over(
            Window.partitionBy(range_col).orderBy(clamped_length, row_id_col)
        )
        - 1
    )
    num_shorter = long_array(
        accumulate((histogram.get(n, 0) for n in range(capacity)), initial=0)
    )[clamped_length.cast("int")]
    ranked = materialized.withColumn(
        range_col, ranges.index(sort_key(clamped_length, row_id_col))
    ).withColumn(rank_col, global_rank - num_shorter)

    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    plan_df = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), SlotAllocation._fields)
    )
    allocation = F.col(allocation_col)
    slot_index = F.col(rank_col) - allocation["first_rank"]
    join_condition = (
        (clamped_length == allocation["length"])
        & (slot_index >= 0)
        & (slot_index < allocation["count"])
    )
    assigned = ranked.join(
        F.broadcast(plan_df.select(F.struct("*").alias(allocation_col))),
        join_condition,
        "left",
    )
    return assigned.withColumns(
        {
            "sequence_id": allocation["first_sequence"]
            + F.call_function("div", slot_index, allocation["per_sequence"]),
            "offset": allocation["offset"]
            + slot_index % allocation["per_sequence"] * clamped_length,
        }
    ).drop(row_id_col, range_col, rank_col, allocation_col)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` chunks of each length.

    Equally filled sequences are tracked as runs. The best-fitting sequence remains the best fit until the next chunk
    no longer fits, so a whole run is filled at once. Each length adds at most two runs, and a run holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths. The plan therefore has fewer than ``3 * capacity ** 1.5`` rows, and
    usually about ``3 * capacity``.
    """
    runs: list[tuple[int, int, int]] = []
    plan, num_sequences = [], 0
    for length in sorted((length for length in histogram if length > 0), reverse=True):
        num_assigned = 0
        while remaining := histogram[length] - num_assigned:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_sequence, run_size = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = num_sequences
                run_size = -(-remaining // (capacity // length))
                num_sequences += run_size
            per_sequence = min(free_space // length, remaining)
            sequences_used = min(run_size, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    num_assigned,
                    sequences_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_assigned += sequences_used * per_sequence
            insort(
                runs,
                (free_space - per_sequence * length, first_sequence, sequences_used),
            )
            if sequences_used < run_size:
                insort(
                    runs,
                    (
                        free_space,
                        first_sequence + sequences_used,
                        run_size - sequences_used,
                    ),
                )
    return plan


def assemble_sequences(packed: DataFrame, doc_id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", F.col(doc_id_col).alias("doc_id"), "ids"))
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _tokenize_and_chunk(
    tokenizer_path: str, capacity: int, end_id: int, texts: pa.Array
) -> pa.ListArray:
    ids, token_offsets = get_list_buffers(tokenize_texts(tokenizer_path, texts))
    ids = np.insert(ids, token_offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(token_offsets) + 1
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_segment_ids(chunk_offsets)
    chunk_indices = np.arange(chunk_offsets[-1]) - chunk_offsets[doc_indices]
    ends = ((doc_lengths - 1) % capacity + 1)[doc_indices] + chunk_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    fields = [
        chunk_indices.astype(np.int32),
        starts,
        ends - starts,
        to_binary_array(ids, lengths_to_offsets(ends - starts)),
    ]
    chunks = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(chunk_offsets.astype(np.int32), chunks)
