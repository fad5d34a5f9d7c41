"""Map-side prefiltering by key, to minimize the number of rows shuffled.

Keys are broadcast as 64-bit hashes bucketed into short arrays, which is far smaller than the keys themselves.
Hash collisions never affect results: colliding keys simply go through the exact join or aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import (
    fits_broadcast,
    keep_keys,
    lookup_join,
    estimate_row_bytes,
)
from courtledger.sources.workspace import materialize

MAX_LABELS = 1000
_KEYS_PER_BUCKET = 32
# Broadcast bytes per hash (including its share of the bucket row's overhead) and per label index.
_HASH_BYTES, _LABEL_BYTES = 10, 2
_HASH, _HASHES, _BUCKET, _LABEL, _LABELS = (
    f"_sieve_{name}" for name in "hash hashes bucket label labels".split()
)


class KeyPrefilter(NamedTuple):
    """A hash-based key filter with possible false positives but no false negatives.

    Rows with the same key always get the same result. If even the hashes are too large to broadcast, ``buckets``
    is None and all rows match. The key columns must have the same types wherever the filter is used.
    """

    key: Sequence[str]
    buckets: DataFrame | None = None
    bucket_count: int = 1

    @classmethod
    def of(cls, keys_df: DataFrame, key: Sequence[str]) -> KeyPrefilter:
        """Build a filter for the keys in ``keys_df``, which is read more than once."""
        return cls._of_hashes(
            _key_hashes(keys_df, key).distinct(),
            key,
            _estimate_distinct_keys(keys_df, key),
        )

    @classmethod
    def of_repeated(cls, keys_df: DataFrame, key: Sequence[str]) -> KeyPrefilter:
        """Build a filter for the duplicate keys in ``keys_df``. Only key hashes are shuffled to find them."""
        if not fits_broadcast(keys_df, 0):
            return cls(key)
        hash_counts = _key_hashes(keys_df, key).groupBy(_HASH).count()
        duplicate_hashes = materialize(
            hash_counts.filter(F.col("count") > 1).select(_HASH)
        )
        return cls._of_hashes(duplicate_hashes, key, duplicate_hashes.count())

    @classmethod
    def _of_hashes(
        cls, hashes: DataFrame, key: Sequence[str], hash_count: int
    ) -> KeyPrefilter:
        if not fits_broadcast(hashes, hash_count * _HASH_BYTES):
            return cls(key)
        bucket_count = 1 + hash_count // _KEYS_PER_BUCKET
        grouped = hashes.groupBy(_bucket(F.col(_HASH), bucket_count).alias(_BUCKET))
        return cls(
            key,
            F.broadcast(grouped.agg(F.collect_list(_HASH).alias(_HASHES))),
            bucket_count,
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        return rows if self.buckets is None else self._join(rows, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter. Their keys are guaranteed not to be in the key set."""
        return rows.limit(0) if self.buckets is None else self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        hashed_key = key_hash(self.key)
        condition = (
            _bucket(hashed_key, self.bucket_count) == F.col(_BUCKET)
        ) & F.array_contains(_HASHES, hashed_key)
        return rows.join(self.buckets, condition, how)


def key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(*key)


def prefiltered_semi_join(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``keep_keys``, but broadcast the keys or their hashes if they fit, to avoid shuffling unmatched rows."""
    keys_df, key_count = keys_df.select(*key), _estimate_distinct_keys(keys_df, key)
    if fits_broadcast(keys_df, key_count * estimate_row_bytes(keys_df)):
        return keep_keys(rows, F.broadcast(keys_df), key)
    if keys_df.dtypes == rows.select(*key).dtypes:
        rows = KeyPrefilter._of_hashes(
            _key_hashes(keys_df, key).distinct(), key, key_count
        ).caught(rows)
    return keep_keys(rows, keys_df, key)


def lookup_labels(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``lookup_join``, for a materialized table with low-cardinality non-key columns, such as game phases.

    Labels are only guaranteed correct for rows whose key exists in ``lookup_df``. Each key is broadcast as its hash
    and a dictionary-encoded label index. Falls back to a shuffle join if even those are too large, if there are too
    many distinct labels, or on a hash collision.
    """
    key_count = lookup_df.count()
    label_columns = [name for name in lookup_df.columns if name not in key]
    if fits_broadcast(lookup_df, key_count * estimate_row_bytes(lookup_df)):
        return lookup_join(rows, F.broadcast(lookup_df), key)
    if not fits_broadcast(lookup_df, key_count * (_HASH_BYTES + _LABEL_BYTES)):
        return lookup_join(rows, lookup_df, key)
    distinct_labels = (
        lookup_df.select(*label_columns).distinct().limit(MAX_LABELS + 1).collect()
    )
    if len(distinct_labels) > MAX_LABELS:
        return lookup_join(rows, lookup_df, key)

    label_schema = lookup_df.select(*label_columns).schema.toNullable()
    bucket_count = 1 + key_count // _KEYS_PER_BUCKET
    labels = F.array(
        *(
            F.struct(*map(F.lit, values)).cast(label_schema)
            for values in distinct_labels
        )
    )
    label_index = F.array_position(
        labels, F.struct(*label_columns).cast(label_schema)
    ).cast("smallint")
    entry = F.struct(key_hash(key).alias(_HASH), label_index.alias(_LABEL))
    bucket = _bucket(key_hash(key), bucket_count)
    grouped = lookup_df.groupBy(bucket.alias(_BUCKET))
    entries = F.collect_list(entry)
    buckets = materialize(
        grouped.agg(entries[_HASH].alias(_HASHES), entries[_LABEL].alias(_LABELS))
    )
    if not buckets.filter(
        F.array_size(F.array_distinct(_HASHES)) < F.array_size(_HASHES)
    ).isEmpty():
        return lookup_join(rows, lookup_df, key)
    matched_index = F.get(
        _LABELS, F.array_position(_HASHES, key_hash(key)).cast("int") - 1
    ).cast("int")
    indexed = rows.join(
        F.broadcast(buckets), bucket == F.col(_BUCKET), "left"
    ).withColumn(_LABEL, matched_index)
    return indexed.select(
        *rows.columns,
        *(F.get(labels, F.col(_LABEL) - 1)[name].alias(name) for name in label_columns),
    )


def _key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(key_hash(key).alias(_HASH))


def _bucket(hashed_key: Column, bucket_count: int) -> Column:
    return F.pmod(hashed_key, F.lit(bucket_count))


def _estimate_distinct_keys(rows: DataFrame, key: Sequence[str]) -> int:
    """Return the approximate number of distinct keys. It affects only the choice of plan, not the result."""
    return rows.agg(F.approx_count_distinct(key_hash(key))).first()[0]
