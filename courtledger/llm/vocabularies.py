"""Public tokenizers with word-level caching.

About 90% of words have been seen recently, so each worker caches the token ids of recent words and only
tokenises cache misses. The ids are identical to those from tokenising the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping, Sequence, Sized
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from courtledger.llm.batches import (
    Words,
    to_binary_array,
    to_list_array,
    to_str_list,
    get_byte_buffers,
    get_list_buffers,
    lengths_to_offsets,
)

# The published byte-level BPE split pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_CACHE_BYTES = 24 * 1024**2

Encode = Callable[[pa.Array], pa.ListArray]

_WORD_BATCH_SIZE = 64
_TEXT_BATCH_SIZE = 64
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(c.encode()[-2:], "big")
    for c in map(chr, range(128, 0x3001))
    if c.isspace()
]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a file's path in ``directory`` (default ``$TOKENIZER_DIR``). The same path must exist on executors."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class WordCache:
    """Caches ``encode`` results per word, up to ``capacity`` bytes. Evicts the least frequently used when full."""

    def __init__(self, encode: Encode, capacity: int = WORD_CACHE_BYTES):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)

    @property
    def size(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def __call__(self, words: Words) -> pa.ListArray:
        """Return the concatenated ids of each text's words."""
        if self.size > self._capacity:
            self._forget()
        distinct = words.distinct.cast(pa.string())
        batch_indices = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.concatenate(
                [self._uses, np.ones(len(new_words), np.float32)]
            )
        return words.expand(self._ids.take(cache_indices))

    def _forget(self) -> None:
        entry_sizes = (
            pc.binary_length(self._words).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
            + 8
        )
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained = np.sort(
            by_frequency[
                np.cumsum(entry_sizes[by_frequency]) <= self._capacity * 3 // 4
            ]
        )
        # Decay the usage counts so the cache adapts when the input language changes.
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained] * 0.9,
        )


@lru_cache(maxsize=2)
def worker_memo(load: Callable[..., Encode], *arguments: object) -> WordCache:
    """Return the per-process cache for the encoder ``load(*arguments)``. Only the most recent caches are kept."""
    return WordCache(load(*arguments))


def pretokenize(texts: pa.Array) -> Words:
    """Split texts losslessly wherever ASCII whitespace follows a non-whitespace character.

    No ``SPLIT_PATTERN`` match spans such a boundary, so the parts can be tokenised independently.
    """
    data, offsets = get_byte_buffers(texts)
    split_mask = _safe_split_mask(data)
    split_mask[offsets] = True
    word_offsets = np.flatnonzero(split_mask)
    return Words.of(
        to_binary_array(data, word_offsets, pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


def encode_words_batched(
    words: pa.Array, encode: Encode, token_lengths: np.ndarray
) -> pa.ListArray:
    """Batch-encode space-prefixed words with a byte-level encoder, then split the ids per word by token byte length."""
    data, offsets = get_byte_buffers(words)
    is_batch_boundary = ~_safe_split_mask(data)[offsets]
    is_batch_boundary[::_WORD_BATCH_SIZE] = True
    ids, _ = get_list_buffers(
        encode(to_binary_array(data, offsets[is_batch_boundary], pa.string()))
    )
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
    )


def tokenize_texts(path: str, texts: pa.Array) -> pa.ListArray:
    """Encode texts with a ``tokenizers`` file. Adds no special tokens and treats any in the input as plain text."""
    if _splits_by_pattern(_load_tokenizer(path)):
        return worker_memo(_build_word_encoder, path)(pretokenize(texts))
    return _encode_texts(_load_tokenizer(path), texts)


def piece_encoder(path: str) -> Encode:
    """Build a SentencePiece encoder for words without surrounding whitespace."""
    model = piece_model(path)
    return lambda words: _ids_to_list_array(
        model.encode(to_str_list(words), num_threads=1)
    )


def rank_encoder(path: str) -> Encode:
    """Build a byte-level BPE encoder from a rank file. It prepends a space to each word before encoding."""
    ranks = read_ranks(path)
    # tiktoken's regex engine overflows on a million consecutive multibyte spaces, so match long runs in chunks.
    pattern = SPLIT_PATTERN.replace(r"\s+(?!", r"\s{1,10000}(?!")
    model = tiktoken.Encoding(
        path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = _token_lengths(ranks)

    def encode(texts: pa.Array) -> pa.ListArray:
        return _ids_to_list_array(
            [model.encode_ordinary(text) for text in to_str_list(texts)]
        )

    return lambda words: encode_words_batched(
        pc.binary_join_element_wise("", words, " "), encode, token_lengths
    )


@lru_cache(maxsize=1)
def piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> Tokenizer:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    uses_regex = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    return (
        uses_regex
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens)
    )


def _build_word_encoder(path: str) -> Encode:
    tokenizer = _load_tokenizer(path)
    # A byte-level vocabulary represents each byte as one character.
    token_lengths = _token_lengths(tokenizer.get_vocab())
    return lambda words: encode_words_batched(
        words, partial(_encode_texts, tokenizer), token_lengths
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = (
        to_str_list(texts[start : start + _TEXT_BATCH_SIZE])
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
    encoded = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return _ids_to_list_array(
        [encoding.ids for encoding in chain.from_iterable(encoded)]
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte boundaries, including both ends, that is true where whitespace follows other text."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == 32) | (data[1:] - 9 < 5)) & (data[:-1] > 32)
    after_multibyte = np.flatnonzero(mask[1:] & (data > 127)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    mask[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return mask


def _token_lengths(vocab: Mapping[Sized, int]) -> np.ndarray:
    lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    lengths[list(vocab.values())] = [len(token) for token in vocab]
    return lengths


def _ids_to_list_array(ids: Sequence[Sequence[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets
    )
