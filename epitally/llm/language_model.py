"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of every order. Mixture weights are bucketed by the highest order whose context has been seen and
by that context's frequency on a log2 scale.

The weights are fitted on leave-one-out counts: each training document is held out in turn and
predicted from the rest, and expectation-maximisation (EM) maximises the held-out likelihood.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm import ngram_counts
from epitally.llm.ngram_counts import CountedCorpus, Segment, TrainingTotals

MAX_ORDER = 5

_BUCKETS_PER_ORDER = 64
_EM_STEPS = 200
_EM_TOLERANCE = 1e-5

# EM needs only the ratios between a token's estimates. Quantising them to powers of two bins all
# held-out tokens into a histogram whose size is bounded regardless of the corpus size.
_RATIO_BITS = 4
_NEGLIGIBLE_RATIO_CODE = (1 << _RATIO_BITS) - 1

_HISTOGRAM_SCHEMA = pa.schema({"cell": pa.int64(), "tokens": pa.int64()})
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "trained_on": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "unigram_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class InterpolatedModel:
    """An n-gram model. `weights[bucket, n]` is the weight of order `n`; order 0 is uniform."""

    corpus: CountedCorpus
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        segment_bytes: int = ngram_counts.SEGMENT_BYTES,
    ) -> "InterpolatedModel":
        """Fit on the rows of `docs` where `is_training` is true. Other rows are only scored.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end marker is appended.
        `segment_bytes` sets how much text a task holds in memory and does not affect results.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        corpus = ngram_counts.count_ngrams(docs, is_training, order, segment_bytes)
        segment_histograms = corpus.map_segments(
            partial(_build_held_out_histogram, corpus.totals), _HISTOGRAM_SCHEMA
        )
        cell_totals = segment_histograms.groupBy("cell").agg(
            F.sum("tokens").alias("tokens")
        )
        histogram = (
            ngram_counts.checkpoint_and_free_shuffles(cell_totals)
            .toArrow()
            .sort_by("cell")
        )
        cells, token_counts = (column.to_numpy() for column in histogram.columns)
        return cls(corpus, _fit_mixture_weights(cells, token_counts, order))

    def scores(self) -> DataFrame:
        """Return one row per corpus row, with the log10 probability of its whole text.

        Columns are `doc_id`, `trained_on`, `score`, `n_tokens`, `n_known` (tokens seen in
        training) and `unigram_score`, a baseline with add-half smoothing.

        A null or blank text consists of just the end marker. Ids are passed through, so they may be
        null or duplicated, and duplicate rows are each counted. Without training rows, every token
        maps to the single unknown token and scores 0. Other columns are ignored, and empty input
        produces empty output.
        """
        return self.corpus.map_segments(
            partial(_score_segment, self.corpus.totals, self.weights), _SCORES_SCHEMA
        )


def _estimate_ngram_probabilities(
    segment: Segment, counts: np.ndarray, totals: TrainingTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability under every order (0 for unseen contexts)."""
    estimates = np.empty((len(counts) + 1, counts.shape[1]))
    estimates[0] = 1 / (totals.distinct_tokens + 1)
    estimates[1] = counts[0] / np.maximum(totals.tokens, 1)
    buckets = np.where(
        totals.tokens > 0, _BUCKETS_PER_ORDER, np.zeros(counts.shape[1], np.int64)
    )
    for order in range(2, len(counts) + 1):
        context_counts = segment.previous(counts[order - 2], totals.documents)
        estimates[order] = counts[order - 1] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
    return buckets, estimates


def _build_held_out_histogram(
    totals: TrainingTotals, segment: Segment, counts: np.ndarray
) -> list[np.ndarray]:
    """Build the histogram of leave-one-document-out estimates for a segment's training tokens."""
    doc_idx = np.repeat(np.arange(len(segment.lengths)), segment.lengths)
    is_training = segment.trains[doc_idx]
    for order, order_counts in enumerate(counts, 1):
        doc_ngram_keys = segment.ngrams(order) + doc_idx.astype(np.uint64)
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        order_counts -= in_doc_counts[inverse] * is_training
    remaining_totals = totals._replace(
        documents=totals.documents - 1, tokens=totals.tokens - segment.lengths[doc_idx]
    )
    cells, estimates = _estimate_ngram_probabilities(segment, counts, remaining_totals)
    max_estimate = estimates.max(axis=0)
    for estimate in estimates:
        neg_log_ratios = -np.log2(
            np.maximum(estimate / max_estimate, 0.5**_NEGLIGIBLE_RATIO_CODE)
        )
        cells = cells << _RATIO_BITS | np.rint(neg_log_ratios).astype(np.int64)
    return list(np.unique(cells[is_training], return_counts=True))


def _fit_mixture_weights(
    cells: np.ndarray, token_counts: np.ndarray, order: int
) -> np.ndarray:
    """Fit mixture weights by EM, with a pseudocount of 1 per usable order to avoid zero weights."""
    buckets = cells >> _RATIO_BITS * (order + 1)
    ratio_codes = (
        cells[:, None] >> _RATIO_BITS * np.arange(order, -1, -1)
        & _NEGLIGIBLE_RATIO_CODE
    )
    ratios = np.where(ratio_codes == _NEGLIGIBLE_RATIO_CODE, 0.0, 0.5**ratio_codes)
    pseudocounts = np.repeat(np.tri(order + 1), _BUCKETS_PER_ORDER, axis=0)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        responsibilities = weights[buckets] * ratios
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = pseudocounts + np.stack(
            [
                np.bincount(buckets, column, len(pseudocounts))
                for column in responsibilities.T
            ],
            1,
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _score_segment(
    totals: TrainingTotals, weights: np.ndarray, segment: Segment, counts: np.ndarray
) -> list:
    buckets, estimates = _estimate_ngram_probabilities(segment, counts, totals)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_probs = (counts[0] + 0.5) / (
        totals.tokens + 0.5 * (totals.distinct_tokens + 1)
    )
    token_metrics = (
        (counts[0] > 0).astype(np.int64),
        np.log10(unigram_probs),
        np.log10(interpolated_probs),
    )
    doc_metrics = (np.add.reduceat(values, segment.starts) for values in token_metrics)
    return [segment.doc_ids, segment.trains, segment.lengths, *doc_metrics]
