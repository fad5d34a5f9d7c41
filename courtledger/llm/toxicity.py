"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector. Each pair of terms in a text contributes the dot product of their
vectors, so unlike a linear model it can learn that an insult combined with a group name is worse than the two apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm import batches
from courtledger.llm.batches import (
    Words,
    to_list_array,
    get_list_buffers,
    map_texts,
    lengths_to_offsets,
)
from courtledger.llm.frames import sanitize_text
from courtledger.llm.training import sample_labelled_docs, minimize, sigmoid
from courtledger.sources.workspace import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Critical value of the G-test for independence of term and label at p = 0.01.
G_TEST_THRESHOLD = 6.63
# BM25 parameters: term frequency saturation (k1), length normalisation (b) and average document length.
SATURATION = 2.0
LENGTH_SHARE = 0.5
TYPICAL_WORDS = 300
# Prior log odds that a text is toxic.
PRIOR_BIAS = -2.0

_FEATURES_SCHEMA = "array<struct<term: int, strength: float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``terms`` holds sorted term hashes, aligned with ``weights`` and the columns of ``factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add the probability that each full text is toxic, assuming balanced classes.

        A null or empty text has no terms and is scored from the bias alone. Identical texts get identical scores.
        """
        return docs.withColumn(
            output_col,
            map_texts(
                docs.sparkSession,
                sanitize_text(text_col),
                self._probabilities,
                "double",
            ),
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        matrix = _TermMatrix(_extract_features(self.terms, texts), len(self.terms))
        return pa.array(
            sigmoid(matrix.forward(self.bias, self.weights, self.factors)[0])
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 2048,
    rank: int = 4,
    weight_penalty: float = 80.0,
    factor_penalty: float = 2.0,
    max_steps: int = 1000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents (see :func:`sample_labelled_docs`).

    A term is a lower-cased alphanumeric token, or a prefix of one with a length in ``STEM_LENGTHS``, so that unseen
    inflections still match. Terms are hashed to 31 bits, and the feature value is the BM25 term frequency
    (Robertson and Walker, 1994). Up to ``max_terms`` terms are selected in Spark, so at most
    ``max_examples * max_terms`` values are collected to the driver. Terms more strongly associated with one class
    are regularised less (Wang and Manning, 2012). Examples are weighted to balance the two classes.
    With no training examples, the model predicts non-toxic for every text.
    """
    examples = materialize(
        sample_labelled_docs(docs, labels, label, max_examples), "zstd"
    )
    terms, term_scales = _select_terms(examples, max_terms)
    features = map_texts(
        docs.sparkSession,
        F.col("text"),
        partial(_extract_features, terms),
        _FEATURES_SCHEMA,
    )
    table = (
        examples.select("id", "label", features.alias("features"))
        .toArrow()
        .sort_by("id")
    )
    matrix = _TermMatrix(table["features"].combine_chunks(), len(terms))
    targets = table["label"].to_numpy()
    sample_weights = np.where(
        targets, (len(targets) - targets.sum() + 0.5) / (targets.sum() + 0.5), 1
    )

    def unpack(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            params[0],
            params[1 : 1 + len(terms)] * term_scales,
            params[1 + len(terms) :].reshape(rank, len(terms)),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights, factors = unpack(params)
        logits, factor_sums = matrix.forward(bias, weights, factors)
        errors = sample_weights * (sigmoid(logits) - targets)
        weight_grad, factor_grad = matrix.backward(errors, factor_sums, factors)
        gradient = np.concatenate(
            [[errors.sum()], weight_grad * term_scales, factor_grad.ravel()]
        )
        loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return loss + penalties @ (params - prior) ** 2, gradient + 2 * penalties * (
            params - prior
        )

    sizes = [1, len(terms), rank * len(terms)]
    prior = np.repeat([PRIOR_BIAS, 0, 0], sizes)
    penalties = np.repeat([0.005, weight_penalty, factor_penalty], sizes)
    # Initialise the factors randomly: all-zero factors have zero gradient and would never update.
    initial_params = np.random.default_rng(0).normal(
        prior, np.repeat([0, 0, 0.1], sizes)
    )
    loss_curvature = np.concatenate(
        [[1], matrix.mean_squares(sample_weights) * term_scales**2, np.zeros(sizes[2])]
    )
    best_params = minimize(
        objective,
        initial_params,
        max_steps,
        tolerance=3e-3,
        curvature=2 * penalties + loss_curvature,
    )
    return ToxicityModel(terms, *unpack(best_params))


class _TermMatrix:
    """A sparse document-term matrix with the factorization machine's forward and backward passes.

    Pairwise interactions are divided by the text's term count so they do not dominate the linear part in long texts.
    """

    def __init__(self, features: pa.ListArray, n_terms: int):
        term_indices, values = (
            field.to_numpy() for field in features.flatten().flatten()
        )
        term_counts = features.value_lengths().to_numpy()
        self._terms = term_indices.astype(np.intp)
        self._texts = batches.offsets_to_segment_ids(lengths_to_offsets(term_counts))
        self._strengths = values
        self._squares = values.astype(float) ** 2
        self._n_terms = n_terms
        self._scale = 1 / np.maximum(term_counts, 1)

    def forward(
        self, bias: float, weights: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and per-text factor sums. A squared sum counts each pair twice, plus self-interactions."""
        factor_sums = np.array([self._by_text(row, self._strengths) for row in factors])
        factor_sums = factor_sums.reshape(len(factors), len(self._scale))
        interactions = (
            (factor_sums**2).sum(axis=0)
            - self._by_text((factors**2).sum(axis=0), self._squares)
        ) / 2
        return (
            bias + self._by_text(weights, self._strengths) + self._scale * interactions,
            factor_sums,
        )

    def backward(
        self, errors: np.ndarray, factor_sums: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scaled_errors = errors * self._scale
        sum_grad = np.array(
            [self._by_term(scaled_errors * row, self._strengths) for row in factor_sums]
        ).reshape(factors.shape)
        return self._by_term(
            errors, self._strengths
        ), sum_grad - factors * self._by_term(scaled_errors, self._squares)

    def mean_squares(self, sample_weights: np.ndarray) -> np.ndarray:
        """Return the weighted mean of each term's squared feature value across texts."""
        return self._by_term(sample_weights, self._squares) / max(
            sample_weights.sum(), 1
        )

    def _by_text(self, per_term: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._texts, per_term[self._terms] * values, len(self._scale)
        )

    def _by_term(self, per_text: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._terms, per_text[self._texts] * values, self._n_terms)


def _select_terms(examples: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the top terms by G-test against the label, plus the most frequent, which may matter only in interactions.

    Each term is returned with a scale factor: the absolute difference between its toxic log odds and the overall log
    odds, times the test's z-score. A term that two toxic texts share by chance is therefore heavily regularised. Both
    statistics use presence only, so the same applies to a term in every text, however often toxic texts repeat it.
    """
    n_texts, n_toxic = map(
        F.lit, examples.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    )
    term_hashes = map_texts(
        examples.sparkSession, F.col("text"), _extract_distinct_terms, "array<int>"
    )
    occurrences = examples.select(F.explode(term_hashes).alias("term"), "label")
    term_counts = occurrences.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    term_counts = materialize(term_counts.filter(F.col("texts") > 1))

    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    base_rate = (n_toxic + 0.5) / (n_texts + 1)
    split_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    g_stat = 2 * (split_log_likelihood - _log_likelihood(n_toxic, n_texts))
    frequent = term_counts.orderBy(doc_freq.desc(), "term").limit(max_terms // 32)
    significant = (
        term_counts.filter(g_stat > G_TEST_THRESHOLD)
        .orderBy(g_stat.desc(), "term")
        .limit(max_terms - max_terms // 32)
    )
    log_odds_diff = F.abs(
        F.log(
            (toxic_freq + base_rate)
            / (doc_freq - toxic_freq + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
    )
    term_scale = (log_odds_diff + 0.1) * F.sqrt(F.greatest(g_stat, F.lit(1.0)))
    selected = (
        frequent.union(significant)
        .select("term", term_scale.alias("leaning"))
        .toArrow()
    )
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["leaning"].to_numpy()[first_indices]


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed success rate."""
    parts = [
        F.when(count > 0, count * F.log(count / trials)).otherwise(0.0)
        for count in (successes, trials - successes)
    ]
    return parts[0] + parts[1]


def _hash_word_terms(words: pa.Array) -> pa.ListArray:
    """Hash each word's tokens and their prefixes. Short tokens repeat, so every token yields equally many hashes."""
    splits = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    non_empty = pc.not_equal(splits.flatten(), "")
    tokens = splits.flatten().filter(non_empty)
    forms = [
        tokens,
        *(pc.utf8_slice_codeunits(tokens, 0, length) for length in STEM_LENGTHS),
    ]
    offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
        splits.offsets.to_numpy()
    ]
    return to_list_array(
        np.stack([_hash_terms(form) for form in forms], axis=1).ravel(),
        offsets * len(forms),
    )


def _hash_terms(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    return (batches.hash_strings(encoded.dictionary) >> 33).astype(np.int32)[
        encoded.indices.to_numpy()
    ]


def _extract_distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct term hashes of each text."""
    words = Words.split(texts)
    text_indices, hashes, _ = batches.value_counts(
        words.expand(_hash_word_terms(words.distinct))
    )
    return to_list_array(
        hashes, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def _extract_features(terms: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Return each text's sparse features: indices into ``terms`` and their BM25 term frequencies."""
    words = Words.split(texts)
    text_indices, term_indices, counts = batches.value_counts(
        words.expand(_lookup_term_indices(terms, _hash_word_terms(words.distinct)))
    )
    length_norm = (
        1 - LENGTH_SHARE + LENGTH_SHARE * words.counts[text_indices] / TYPICAL_WORDS
    )
    bm25_tf = counts * (SATURATION + 1) / (counts + SATURATION * length_norm)
    features = pa.StructArray.from_arrays(
        [term_indices, bm25_tf.astype(np.float32)], ["term", "strength"]
    )
    return to_list_array(
        features, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def _lookup_term_indices(terms: np.ndarray, hashes: pa.ListArray) -> pa.ListArray:
    """Map each list of hashes to indices into ``terms``, dropping out-of-vocabulary hashes."""
    indices = pc.index_in(hashes.flatten(), value_set=pa.array(terms, pa.int32()))
    valid_offsets = lengths_to_offsets(
        indices.is_valid().to_numpy(zero_copy_only=False)
    )
    return to_list_array(
        indices.drop_null(), valid_offsets[get_list_buffers(hashes)[1]]
    )
