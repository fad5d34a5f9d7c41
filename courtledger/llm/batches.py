"""Vectorised text processing in slices of a few megabytes, with supporting Arrow and NumPy array utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from courtledger.session import add_package_to_worker_path

SLICE_BYTES = 2 * 1024**2


def map_texts(
    spark: SparkSession,
    texts: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of ``texts``, which must not contain nulls.

    A slice holds about ``SLICE_BYTES``, or one longer text, so worker memory does not grow with the batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_by_size(
                pc.binary_length(batch).to_numpy(), SLICE_BYTES
            ):
                yield kernel(batch[start:stop])

    add_package_to_worker_path(spark)
    # Mark the UDF nondeterministic so Catalyst does not inline it into downstream filters and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(texts)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total size of at most ``limit`` plus the size of its first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so expensive operations run once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace: space, and tab through carriage return."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls.of(
            word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def total(self, counts_by_code: np.ndarray) -> np.ndarray:
        """Look up each word's count by dictionary code and sum the counts per text."""
        return segment_sums(counts_by_code[self.codes], self.offsets)

    def expand(self, lists_by_code: pa.ListArray) -> pa.ListArray:
        """Look up each word's list by dictionary code and concatenate the lists per text."""
        gathered = lists_by_code.take(self.codes)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(length, len(ends) + length) <= ends)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(counts)[offsets])


def run_start_mask(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(sorted_columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in sorted_columns]
    )
    return is_run_start


def value_counts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the non-negative ints in each list. Return list indices, values and counts, sorted by list and value."""
    values, offsets = get_list_buffers(lists)
    pairs = np.sort(offsets_to_segment_ids(offsets) << 32 | values)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts].astype(np.int32),
        np.diff(run_starts, append=len(pairs)),
    )


def get_list_buffers(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the offsets of its lists within them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes and the offsets of its values within them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Wrap the buffer of ``values`` as one binary value per segment. Offsets are in elements, not bytes."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, offset_buffer, pa.py_buffer(values.view(np.uint8))],
    )


def to_str_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(strings)), np.uint64, len(strings)
    )
