"""Near-duplicate removal using SimHash (Charikar, 2002), with pigeonring filtering (Qin and Xiao, 2018).

The bits of a fingerprint form a ring of ``distance + 1`` segments. If two fingerprints differ in at most ``distance``
bits, there is a starting segment from which every chain of consecutive segments stays within its proportional share
of that threshold. That segment matches exactly, so it is the bucket key, and longer chains prune the bucket's
candidates before the full Hamming distance check. Oversized buckets are split again using a ring over their free bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import (
    to_bytes_list,
    get_list_buffers,
    map_texts,
    offsets_to_segment_ids,
    slice_by_size,
)
from courtledger.llm.frames import materialize_with_row_ids, sanitize_text
from courtledger.operators.graphs import label_components
from courtledger.operators.joins import (
    broadcast_if_small,
    equi_join,
    lookup_join,
    union_all,
)
from courtledger.session import add_package_to_worker_path
from courtledger.sources.workspace import materialize

SEED = 42
BUCKET_LIMIT = 1024
CHAIN_LENGTH = 3

_SHINGLE_BATCH_SIZE = 1 << 15
_MEMBER_BATCH_SIZE = 1 << 16
_BUCKET_KEY = ["fixed", "segment", "bits"]
_BUCKET_ENTRY_SCHEMA = "fingerprint long, fixed long, segment long, bits long"


def with_simhash(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in more than half of the text's shingle hashes.

    A-Z is lowercased and words are split on ASCII whitespace. Each shingle is joined with spaces and hashed with XXH64
    (seed 42), counting duplicates. Text shorter than a shingle forms one shingle; null or blank text has fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    return docs.withColumn(
        "fingerprint",
        map_texts(docs.sparkSession, sanitize_text(text_col), fingerprint_fn, "long"),
    )


def with_components(
    fingerprinted: DataFrame,
    distance: int = 4,
    doc_id_col: str = "doc_id",
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add ``component_id``, the minimum id in each connected component of fingerprints within ``distance`` bits.

    Every row is preserved as a separate node, regardless of its id. Null ids are ignored, so ``component_id`` is null
    only if all ids in the component are null. Null fingerprints are connected only to each other.
    """
    materialized = materialize(fingerprinted.drop("component_id"))
    component_minima = _compute_component_minima(
        materialized, F.col(doc_id_col), distance, bucket_limit
    )
    return lookup_join(
        materialized,
        component_minima.withColumnRenamed("lowest", "component_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    distance: int = 4,
    text_col: str = "text",
    doc_id_col: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per connected component, with its columns unchanged.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by input order.
    """
    wrapped_docs = docs.select(
        F.struct("*").alias("doc"),
        F.col(doc_id_col).alias("id"),
        F.col(text_col).alias("text"),
    )
    materialized, row_id_col = materialize_with_row_ids(
        with_simhash(wrapped_docs, shingle_words).drop("text")
    )
    precedence = F.struct(F.col("id").isNull().alias("unnamed"), "id", row_id_col)
    component_minima = _compute_component_minima(
        materialized, precedence, distance, BUCKET_LIMIT
    )
    joined = lookup_join(
        materialized.select(row_id_col, "fingerprint"),
        component_minima,
        ["fingerprint"],
    )
    duplicates = materialize(
        joined.filter(F.col(row_id_col) != F.col("lowest")[row_id_col]).select(
            row_id_col
        )
    )
    return materialized.join(
        broadcast_if_small(duplicates), row_id_col, "left_anti"
    ).select("doc.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must be materialized and distinct. No task holds more than ``bucket_limit`` members of a bucket,
    and no member is dropped: oversized buckets are split until they fit, which terminates because their members differ
    in the free bits. Each bucket emits a spanning forest, so a large near-duplicate cluster never expands to all pairs.
    """
    if not 0 <= distance < 32:
        raise ValueError("distance must be from 0 to 31")
    # Any bucket above this size has at least one free bit for each segment of its ring.
    max_bucket_size = max(bucket_limit, 2**distance)
    add_package_to_worker_path(fingerprints.sparkSession)
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("fixed")
    ).dropna()
    buckets = []
    while True:
        entries = materialize(
            pending.mapInArrow(
                partial(_generate_bucket_entries, distance), _BUCKET_ENTRY_SCHEMA
            )
        )
        oversized_buckets = materialize(
            entries.groupBy(*_BUCKET_KEY)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        entries_within_limit = equi_join(
            entries, oversized_buckets, _BUCKET_KEY, "left_anti"
        ).repartition(*_BUCKET_KEY)
        buckets.append(
            entries_within_limit.groupBy(*_BUCKET_KEY).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        if oversized_buckets.isEmpty():
            break
        entries_to_split = equi_join(
            entries, oversized_buckets, _BUCKET_KEY, "left_semi"
        )
        pending = entries_to_split.select(
            "fingerprint", F.col("fixed").bitwiseOR(F.col("segment")).alias("fixed")
        ).distinct()
    candidate_buckets = union_all(buckets).filter(F.size("members") > 1)
    return materialize(
        candidate_buckets.mapInArrow(
            partial(_build_spanning_forests, distance), "a long, b long"
        )
    )


def _compute_component_minima(
    materialized: DataFrame, value: Column, distance: int, bucket_limit: int
) -> DataFrame:
    """Return each distinct fingerprint with its component's ``lowest`` value. Exact duplicates are merged first."""
    distinct_fingerprints = materialize(
        materialized.groupBy("fingerprint").agg(F.min(value).alias("lowest"))
    )
    edges = find_near_duplicate_edges(distinct_fingerprints, distance, bucket_limit)
    labelled = materialize(
        label_components(
            distinct_fingerprints.withColumn("label", F.col("fingerprint")),
            "label",
            edges,
        )
    )
    minima = labelled.groupBy("label").agg(F.min("lowest").alias("lowest"))
    return lookup_join(labelled.drop("lowest"), minima, ["label"]).drop("label")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros(len(texts), np.int64)
    for i, text in enumerate(to_bytes_list(texts)):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprints[i] = np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0]
    return pa.array(fingerprints)


@lru_cache(maxsize=4096)
def _segment_masks(fixed: int, distance: int) -> np.ndarray:
    """Return the masks of ``distance + 1`` consecutive segments that partition the bits not set in ``fixed``."""
    free_bits = np.array(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], np.uint64
    )
    return np.array(
        [segment.sum() for segment in np.array_split(free_bits, distance + 1)],
        np.uint64,
    ).view(np.int64)


def _batch_segment_masks(fixed: np.ndarray, distance: int) -> np.ndarray:
    unique_masks, inverse = np.unique(fixed, return_inverse=True)
    return np.array(
        [_segment_masks(mask, distance) for mask in unique_masks.tolist()], np.int64
    ).reshape(-1, distance + 1)[inverse]


def _generate_bucket_entries(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one bucket entry per fingerprint and ring segment, keyed by the fixed bits and the segment's bits."""
    for batch in batches:
        fingerprints, fixed = (
            np.repeat(batch[name].to_numpy(), distance + 1)
            for name in ("fingerprint", "fixed")
        )
        segments = _batch_segment_masks(batch["fixed"].to_numpy(), distance).ravel()
        columns = [fingerprints, fixed, segments, fingerprints & (fixed | segments)]
        yield pa.record_batch(columns, ["fingerprint", *_BUCKET_KEY])


def _build_spanning_forests(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slice_by_size(
            batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
        ):
            buckets = batch[start:stop]
            members, offsets = get_list_buffers(buckets["members"])
            roots = np.arange(len(members))
            for left, right in _find_near_pairs(
                members, offsets, _chain_masks(buckets, distance), distance
            ):
                _union_pairs(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            yield pa.record_batch(
                [members[non_roots], members[roots[non_roots]]], ["a", "b"]
            )


def _chain_masks(buckets: pa.RecordBatch, distance: int) -> np.ndarray:
    """Return the masks for chains of 1, 2, ... segments, starting at each bucket's own segment."""
    rings = _batch_segment_masks(buckets["fixed"].to_numpy(), distance)
    starts = (rings == buckets["segment"].to_numpy()[:, None]).argmax(axis=1)
    segment_indices = (starts[:, None] + np.arange(min(CHAIN_LENGTH, distance + 1))) % (
        distance + 1
    )
    return np.bitwise_or.accumulate(
        np.take_along_axis(rings, segment_indices, axis=1), axis=1
    )


def _find_near_pairs(
    members: np.ndarray, offsets: np.ndarray, chain_masks: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-bucket members within ``distance`` bits, comparing at strides of 1, 2, and so on."""
    members = members.view(np.uint64)
    chain_masks = chain_masks.view(np.uint64)
    bucket_ids = offsets_to_segment_ids(offsets)
    active = np.arange(len(members))
    num_following = offsets[1:][bucket_ids] - active - 1
    for stride in range(1, num_following.max() + 1):
        left = active = active[num_following[active] >= stride]
        diff_bits = members[left] ^ members[left + stride]
        for chain_length in range(2, chain_masks.shape[1] + 1):
            threshold = chain_length * distance // (distance + 1)
            is_candidate = (
                np.bitwise_count(
                    diff_bits & chain_masks[bucket_ids[left], chain_length - 1]
                )
                <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= distance]
        yield left, left + stride


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place. ``roots`` is fully path-compressed on entry and on return."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
