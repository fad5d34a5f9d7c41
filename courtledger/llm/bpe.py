"""Byte-level BPE encoding and decoding using a rank file.

Each piece of text starts as single bytes. The lowest-ranked adjacent pair (leftmost on ties) is merged repeatedly
until no pair is in the vocabulary. A segment tree over the byte positions keeps the next pair at its root. Each merge
updates three leaves, so a piece of ``n`` bytes takes ``O(n log n)`` steps. Pieces of similar length are vectorized as
rows of one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from courtledger.llm.batches import (
    to_list_array,
    to_str_list,
    get_byte_buffers,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
)
from courtledger.llm.frames import sanitize_text, with_struct_fields
from courtledger.llm.vocabularies import (
    SPLIT_PATTERN,
    Encode,
    encode_words_batched,
    read_ranks,
    pretokenize,
    worker_memo,
)
from courtledger.session import add_package_to_worker_path

_NO_TOKEN = (1 << 31) - 1
# Leaves pack rank (high bits) and position (low bits), so the minimum is the leftmost pair with the lowest rank.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = _NO_TOKEN << _POSITION_BITS
_LEAF_BATCH_SIZE = 1 << 16
_ID_BATCH_SIZE = 1 << 20
# Above this width, so few pieces fit in a batch that merging them one at a time is faster.
_MAX_ROW_WIDTH = 1 << 11


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    output_col: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of each text. Each match of ``pattern`` is encoded separately, with no special tokens.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicate rows get identical ids.
    """
    kernel = partial(_encode, ranks_path, pattern)
    return docs.withColumn(
        output_col,
        map_texts(docs.sparkSession, sanitize_text(text_col), kernel, "array<int>"),
    )


def decode_ids(
    df: DataFrame, ranks_path: str, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add the decoded bytes of each id array, or null if the array is null or contains a null or unknown id.

    The result is binary because a slice of a token sequence can start or end inside a multi-byte character.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy(), _ID_BATCH_SIZE
            ):
                yield _load_vocabulary(ranks_path).decode(batch[start:stop])

    add_package_to_worker_path(df.sparkSession)
    return df.withColumn(
        output_col, F.arrow_udf(decode, "binary").asNondeterministic()(ids_col)
    )


def encode_and_decode(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids`, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _encode(ranks_path, pattern, texts)
        return pa.StructArray.from_arrays(
            [ids, _load_vocabulary(ranks_path).decode(ids)], ["ids", "decoded"]
        )

    return_type = "struct<ids: array<int>, decoded: binary>"
    return with_struct_fields(
        docs,
        map_texts(docs.sparkSession, sanitize_text(text_col), round_trip, return_type),
    )


class Vocabulary:
    """A byte-level BPE vocabulary in which each token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for each byte; {len(missing)} are missing"
            )
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.token_bytes = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces that exactly match a token skip merging."""
        data, offsets = get_byte_buffers(pieces)
        exact_ids = (
            pc.index_in(pieces.cast(pa.binary()), value_set=self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        starts, lengths = offsets[:-1], np.diff(offsets)
        widths = np.where(
            exact_ids < 0, 1 << np.frexp(lengths - 1)[1].astype(np.int64), 0
        ) * (lengths > 0)

        # Store each token's id at its first byte position and _NO_TOKEN at the remaining positions.
        ids = np.where(
            (exact_ids < 0)[offsets_to_segment_ids(offsets)],
            self._byte_ids[data],
            _NO_TOKEN,
        )
        in_vocab = (exact_ids >= 0) & (lengths > 0)
        ids[starts[in_vocab]] = exact_ids[in_vocab]
        for width in np.unique(widths[widths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            if width > _MAX_ROW_WIDTH:
                for start, stop in zip(starts[bucket], offsets[bucket + 1]):
                    ids[start:stop] = self._merge_one(ids[start:stop].tolist())
                continue
            for batch in np.array_split(
                bucket, -(-len(bucket) * width // _LEAF_BATCH_SIZE)
            ):
                in_bounds = np.arange(width) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(width))[in_bounds]
                rows = np.full(in_bounds.shape, _NO_TOKEN)
                rows[in_bounds] = ids[positions]
                ids[positions] = self._merge_rows(rows)[in_bounds]
        has_token = ids != _NO_TOKEN
        return to_list_array(
            ids[has_token].astype(np.int32), lengths_to_offsets(has_token)[offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of byte ids. Rows must be padded with ``_NO_TOKEN`` to a power-of-two width."""
        n_rows, width = rows.shape
        # Each row uses 2 * width slots per array. In ids, the second half is padding that separates the rows.
        ids, tree = np.full((n_rows, 2 * width), _NO_TOKEN), np.full(
            (n_rows, 2 * width), _NO_PAIR
        )
        ids[:, :width] = rows
        tree[:, width:] = self._pair_ranks(
            rows, ids[:, 1 : width + 1]
        ) << _POSITION_BITS | np.arange(width)
        for level in (width >> shift for shift in range(1, width.bit_length())):
            children = tree[:, 2 * level : 4 * level]
            tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
        ids, tree = ids.ravel(), tree.ravel()
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1

        def update(base: np.ndarray, pos: np.ndarray, rank: np.ndarray | int) -> None:
            node = pos - base + width
            minimum = rank << _POSITION_BITS | pos - base
            for _ in range(width.bit_length() - 1):
                tree[base + node] = minimum
                minimum = np.minimum(minimum, tree[base + (node ^ 1)])
                node >>= 1
            tree[base + 1] = minimum

        bases = np.arange(n_rows) * 2 * width
        while len(bases := bases[tree[bases + 1] < _NO_PAIR]):
            roots = tree[bases + 1]
            merged = roots >> _POSITION_BITS
            left = bases + (roots & _POSITION_MASK)
            right = next_pos[left]
            after = next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                merged,
                _NO_TOKEN,
                after,
                left,
            )
            update(bases, right, _NO_TOKEN)
            update(bases, left, self._pair_ranks(merged, ids[after]))
            has_prev = left > bases
            before = prev_pos[left[has_prev]]
            update(
                bases[has_prev], before, self._pair_ranks(ids[before], merged[has_prev])
            )
        return ids.reshape(n_rows, -1)[:, :width]

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single long piece. Scalar version of :meth:`_merge_rows`."""
        size, pairs = len(ids), self._pairs
        ids = [*ids, _NO_TOKEN]
        tree = memoryview(np.full(2 * size, _NO_PAIR))
        next_pos = memoryview(np.arange(size + 1) + 1)
        prev_pos = memoryview(np.arange(size + 1) - 1)

        def update(pos: int) -> None:
            rank = pairs.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_TOKEN)
            node = size + pos
            minimum = rank << _POSITION_BITS | pos
            while node and tree[node] != minimum:
                tree[node] = minimum
                minimum = min(minimum, tree[node ^ 1])
                node >>= 1

        for pos in range(size):
            update(pos)
        while (root := tree[1]) < _NO_PAIR:
            left = root & _POSITION_MASK
            right = next_pos[left]
            after = next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                root >> _POSITION_BITS,
                _NO_TOKEN,
                after,
                left,
            )
            for pos in (right, left, max(prev_pos[left], 0)):
                update(pos)
        return ids[:size]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        index, ranks = self._pair_index
        return ranks[index.get_indexer((left << 32 | right).ravel())].reshape(
            left.shape
        )

    @cached_property
    def _pairs(self) -> dict[int, int]:
        """Mapping from each mergeable pair of ids, packed into one integer, to the merged token's rank."""
        ranks = self._ranks
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        return {
            ranks[a] << 32 | ranks[b]: rank
            for a, b, rank in splits
            if a in ranks and b in ranks
        }

    @cached_property
    def _pair_index(self) -> tuple[pd.Index, np.ndarray]:
        """Hash index of ``_pairs`` for vectorized lookups. A miss returns -1, selecting the trailing ``_NO_TOKEN``."""
        return pd.Index(list(self._pairs), np.int64), np.array(
            [*self._pairs.values(), _NO_TOKEN], np.int64
        )


@lru_cache(maxsize=2)
def _load_vocabulary(ranks_path: str) -> Vocabulary:
    return Vocabulary(read_ranks(ranks_path))


def _encode(ranks_path: str, pattern: str, texts: pa.Array) -> pa.ListArray:
    if pattern == SPLIT_PATTERN:
        return worker_memo(_build_word_encoder, ranks_path)(pretokenize(texts))
    return _encode_matches(_load_vocabulary(ranks_path), pattern, texts)


def _build_word_encoder(ranks_path: str) -> Encode:
    vocabulary = _load_vocabulary(ranks_path)
    encode = partial(_encode_matches, vocabulary, SPLIT_PATTERN)
    return lambda words: encode_words_batched(words, encode, vocabulary.token_bytes)


def _encode_matches(
    vocabulary: Vocabulary, pattern: str, texts: pa.Array
) -> pa.ListArray:
    # Use tokenizers only for its regex engine, which classifies letters and numbers the same way as tiktoken.
    split = pre_tokenizers.Split(
        Regex(pattern), "removed", invert=True
    ).pre_tokenize_str
    matches = pa.array(
        [[match for match, _ in split(text)] for text in to_str_list(texts)],
        pa.list_(pa.string()),
    )
    ids = vocabulary.encode(matches.flatten())
    return pa.ListArray.from_arrays(ids.offsets.take(matches.offsets), ids.values)
