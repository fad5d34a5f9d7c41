"""Quality scoring with a linear-chain conditional random field over lines (Lafferty, McCallum and Pereira, 2001).

Each line is labelled good or bad. Its emission score depends on its own features and those of the adjacent lines, and
a learned transition weight encourages adjacent lines to share a label. A document's score is the expected fraction of
its characters in good lines: the forward-backward marginals, weighted by line length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm import batches
from courtledger.llm.batches import (
    Words,
    to_list_array,
    get_byte_buffers,
    get_list_buffers,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from courtledger.llm.frames import sanitize_text, with_struct_fields
from courtledger.llm.training import sample_labelled_docs, minimize, sigmoid

# ASCII character classes whose frequencies are used as line features. All other bytes count as plain letters.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "|",
    "#*$%&<>=_~^{}[]\\/@+`",
)
_NUM_LINE_FEATURES = len(CHARACTER_CLASSES) + 9
_TRAINING_CHAIN_LENGTH = 128


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF: emission ``weights`` for the good label, and the same-label transition weight ``bond``."""

    weights: np.ndarray
    bond: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, from 0 to 1, and ``line_scores``, the probability that each non-blank line is good.

        Null or blank text has no line scores and scores 0. Rows are scored independently, so duplicates score the same.
        """
        return_type = "struct<score: double, line_scores: array<double>>"
        return with_struct_fields(
            docs,
            map_texts(
                docs.sparkSession, sanitize_text(text_col), self._scores, return_type
            ),
        )

    def _scores(self, texts: pa.Array) -> pa.StructArray:
        lines, offsets = _lines(texts)
        emissions = (
            _add_neighbour_features(_extract_line_features(lines, offsets), offsets)
            @ self.weights
        )
        marginals = ChainBatch(offsets).infer(emissions, self.bond).good
        text_indices = offsets_to_segment_ids(offsets)
        lengths = pc.utf8_length(lines).to_numpy()
        total_chars = np.maximum(np.bincount(text_indices, lengths, len(texts)), 1)
        scores = np.minimum(
            np.bincount(text_indices, lengths * marginals, len(texts)) / total_chars,
            1.0,
        )
        return pa.StructArray.from_arrays(
            [scores, to_list_array(marginals, offsets)], ["score", "line_scores"]
        )


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 5000,
    penalty: float = 0.05,
    max_steps: int = 300,
) -> LineModel:
    """Fit a model on at most ``max_examples`` labelled documents (see :func:`sample_labelled_docs`).

    Each line inherits its document's label, so labels never change within a document. Documents are concatenated in
    pairs to provide examples of label transitions. With no training examples, every line scores 0.5.
    """
    sample_df = sample_labelled_docs(docs, labels, label, max_examples)
    features_col = map_texts(
        docs.sparkSession, F.col("text"), _extract_flat_features, "array<float>"
    )
    table = (
        sample_df.select("id", "label", features_col.alias("lines"))
        .toArrow()
        .sort_by("id")
    )
    values, offsets = get_list_buffers(table["lines"].combine_chunks())
    offsets //= _NUM_LINE_FEATURES
    line_labels = np.repeat(table["label"].to_numpy(), np.diff(offsets))

    # The longest chain determines the time per optimizer step, so also split chains at fixed intervals.
    bounds = np.union1d(
        np.append(offsets[::2], offsets[-1]),
        np.arange(0, offsets[-1], _TRAINING_CHAIN_LENGTH),
    )
    chains = ChainBatch(bounds)
    features = _add_neighbour_features(values.reshape(-1, _NUM_LINE_FEATURES), bounds)
    agreements = np.count_nonzero(
        line_labels[chains.followers] == line_labels[chains.followers - 1]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[:-1]
        transition = params[-1]
        posterior = chains.infer(emissions, transition)
        loss = (
            posterior.log_partition - emissions @ line_labels - transition * agreements
        )
        gradient = np.append(
            (posterior.good - line_labels) @ features, posterior.agreements - agreements
        )
        return loss + penalty * (params @ params), gradient + 2 * penalty * params

    params = minimize(
        objective, np.zeros(features.shape[1] + 1), max_steps, tolerance=1e-3
    )
    return LineModel(params[:-1], params[-1])


@dataclass(frozen=True)
class ChainPosterior:
    """Per-line marginals for the good label, expected count of same-label transitions, and log partition function."""

    good: np.ndarray
    agreements: float
    log_partition: float


class ChainBatch:
    """Batched forward-backward inference over linear chains.

    A labelling's unnormalized probability is exp(sum of good-line emissions + transition * agreements), where
    agreements is the number of adjacent line pairs with the same label.
    """

    def __init__(self, offsets: np.ndarray):
        positions = np.arange(offsets[-1]) - offsets[offsets_to_segment_ids(offsets)]
        self.followers = np.flatnonzero(positions)
        self._lasts = offsets[1:][np.diff(offsets) > 0] - 1
        self._layers = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def infer(self, emissions: np.ndarray, transition: float) -> ChainPosterior:
        """Compute the posterior with the forward-backward algorithm.

        Labels are binary, so each message is a scalar: the log odds of a good line given one side of the chain.
        """

        def compute_message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(0, log_odds + transition) - np.logaddexp(
                transition, log_odds
            )

        forward = emissions.copy()
        backward = emissions.copy()
        for indices in self._layers:
            forward[indices] += compute_message(forward[indices - 1])
        for indices in reversed(self._layers):
            backward[indices - 1] += compute_message(backward[indices])

        before = forward[self.followers - 1]
        after = backward[self.followers]
        agreement_probs = sigmoid(
            transition + np.logaddexp(0, before + after) - np.logaddexp(before, after)
        )
        log_partition = (
            np.logaddexp(transition, before).sum()
            + np.logaddexp(0, forward[self._lasts]).sum()
        )
        return ChainPosterior(
            sigmoid(forward + backward - emissions),
            agreement_probs.sum(),
            log_partition,
        )


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the trimmed, non-blank lines and each text's offsets into them."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    mask = pc.not_equal(lines, "")
    return (
        lines.filter(mask),
        lengths_to_offsets(mask.to_numpy(zero_copy_only=False))[
            split.offsets.to_numpy()
        ],
    )


def _extract_line_features(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return one feature row per line, covering length, character classes, first and last character, and repetition."""
    data, bounds = get_byte_buffers(lines)
    words = Words.split(lines)
    byte_lengths = np.diff(bounds)
    n_lines = len(lines)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[data]
    positions = np.flatnonzero(class_ids)
    bin_ids = (
        (np.searchsorted(bounds, positions, "right") - 1) * len(CHARACTER_CLASSES)
        + class_ids[positions]
        - 1
    )
    counts = np.bincount(bin_ids, minlength=n_lines * len(CHARACTER_CLASSES)).reshape(
        n_lines, len(CHARACTER_CLASSES)
    )

    repeats_prev = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    n_distinct = np.bincount(
        batches.value_counts(to_list_array(words.codes, words.offsets))[0],
        minlength=n_lines,
    )
    line_keys = (
        offsets_to_segment_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    return np.column_stack(
        [
            np.sqrt(counts / byte_lengths[:, None]),
            np.log(words.counts) / 5,
            np.log(pc.utf8_length(lines).to_numpy() / words.counts) / 2,
            words.total(pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False))
            / words.counts,
            words.total(pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False))
            / words.counts,
            np.bincount(words.owners[1:][repeats_prev], minlength=n_lines)
            / words.counts,
            1 - n_distinct / words.counts,
            line_counts[inverse] > 1,
            pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1)).to_numpy(
                zero_copy_only=False
            ),
            np.isin(data[bounds[1:] - 1], list(b".!?")),
        ]
    ).astype(np.float32)


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term with the current, previous and next lines' features. Missing neighbours use the line itself."""
    indices = np.arange(len(features))
    chain_ids = offsets_to_segment_ids(offsets)
    before = np.maximum(indices - 1, offsets[chain_ids])
    after = np.minimum(indices + 1, offsets[chain_ids + 1] - 1)
    return np.column_stack(
        [np.ones(len(features)), features, features[before], features[after]]
    )


def _extract_flat_features(texts: pa.Array) -> pa.ListArray:
    lines, offsets = _lines(texts)
    return to_list_array(
        _extract_line_features(lines, offsets).ravel(), offsets * _NUM_LINE_FEATURES
    )
