"""A linear-chain conditional random field for binary word tagging (Lafferty et al., 2001).

A tag sequence's score sums the feature weights of every positive word, plus a coupling weight for
each pair of adjacent positive words. With two tags, any transition matrix reduces to that weight
and a bias. Features are hashed: the word, its prefixes and suffixes, and the adjacent words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.arrays import TokenizedTexts, combine_hashes
from epitally.llm.fitting import minimise

FEATURE_BITS = 22
PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 9, 10, 12)
SUFFIX_BYTES = (3, 4, 5)

# Reserved feature indices, never produced by hashing. ABSENT marks a word too short for an affix.
ABSENT, _BIAS, _COUPLING = range(3)

_SCORE_LIMIT = 30.0
_TRAINING_STEPS = 40


class Chain(NamedTuple):
    """Concatenated texts as `ids` that index feature tables with one row per distinct word."""

    spelling: np.ndarray
    as_previous: np.ndarray
    as_next: np.ndarray
    ids: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> "Chain":
        hashes = words.vocabulary_hashes()
        prefixes = _extract_affix_features(words.vocabulary, PREFIX_BYTES, 1)
        suffixes = _extract_affix_features(
            pc.binary_reverse(words.vocabulary), SUFFIX_BYTES, 2
        )
        spelling = np.stack(
            [_hash_to_feature_index(hashes, 0), *prefixes, *suffixes], axis=1
        )
        continues = np.ones(len(words.ids) + 1, np.bool_)
        continues[words.bounds] = False
        return cls(
            spelling,
            _hash_to_feature_index(hashes, 3),
            _hash_to_feature_index(hashes, 4),
            words.ids,
            continues[1:-1],
        )


class Tagger(NamedTuple):
    """A sparse model of trained `features` and their `weights`. All other weights are 0."""

    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        return weights


def compute_marginals(chain: Chain, weights: np.ndarray) -> np.ndarray:
    """Return each word's marginal probability of a positive tag, given its whole text."""
    return forward_backward(
        _compute_unary_scores(chain, weights), weights[_COUPLING] * chain.continues
    )[0]


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the unary and pairwise positive-tag marginals and the log partition function."""
    if not len(scores):
        return scores, scores, 0.0
    odds = np.exp(scores)
    pair_potentials = np.exp(couplings)
    forward = _compute_forward_odds(odds, pair_potentials)
    backward = _compute_forward_odds(odds[::-1], pair_potentials[::-1])[::-1]
    marginal_odds = forward * backward / odds
    both_positive = pair_potentials * forward[:-1] * backward[1:]
    pair_marginals = both_positive / (1 + forward[:-1] + backward[1:] + both_positive)
    return (
        marginal_odds / (1 + marginal_odds),
        pair_marginals,
        float(np.log1p(forward).sum()),
    )


def train(chains: Sequence[Chain], tags: Sequence[np.ndarray], l2: float) -> Tagger:
    """Maximise the likelihood of `tags`. Only features of positive words get a weight."""
    active_features = [np.array([ABSENT, _BIAS, _COUPLING])]
    for chain, chain_tags in zip(chains, tags):
        active_features.append(chain.spelling[chain.ids[chain_tags]].ravel())
        active_features.append(
            chain.as_previous[chain.ids[:-1][chain_tags[1:] & chain.continues]]
        )
        active_features.append(
            chain.as_next[chain.ids[1:][chain_tags[:-1] & chain.continues]]
        )
    features = np.unique(np.concatenate(active_features))
    compact_ids = np.full(1 << FEATURE_BITS, ABSENT, np.int32)
    compact_ids[features] = np.arange(len(features))
    chains = [
        Chain(*(compact_ids[table] for table in chain[:3]), *chain[3:])
        for chain in chains
    ]

    prior = np.zeros(len(features))
    prior[_BIAS] = np.log((sum(map(np.sum, tags)) + 1e-6) / (sum(map(len, tags)) + 1))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = l2 * (weights - prior)
        loss = gradient @ (weights - prior) / 2
        for chain, chain_tags in zip(chains, tags):
            loss += _accumulate_gradient(gradient, chain, chain_tags, weights)
        gradient[ABSENT] = 0
        return loss, gradient

    return Tagger(features, minimise(objective, prior, _TRAINING_STEPS, tolerance=1e-4))


def _accumulate_gradient(
    gradient: np.ndarray, chain: Chain, tags: np.ndarray, weights: np.ndarray
) -> float:
    """Add expected minus observed feature counts to `gradient`, and return the chain's loss."""
    scores = _compute_unary_scores(chain, weights)
    marginals, pair_marginals, log_partition = forward_backward(
        scores, weights[_COUPLING] * chain.continues
    )
    errors = marginals - tags
    vocab_size = len(chain.spelling)
    positive_pairs = np.count_nonzero(tags[:-1] & tags[1:] & chain.continues)

    by_word = np.bincount(chain.ids, errors, vocab_size).repeat(chain.spelling.shape[1])
    by_previous = np.bincount(chain.ids[:-1], errors[1:] * chain.continues, vocab_size)
    by_next = np.bincount(chain.ids[1:], errors[:-1] * chain.continues, vocab_size)
    for table, error_sums in zip(chain[:3], (by_word, by_previous, by_next)):
        gradient += np.bincount(table.ravel(), error_sums, len(gradient))
    gradient[_BIAS] += errors.sum()
    gradient[_COUPLING] += pair_marginals[chain.continues].sum() - positive_pairs
    return log_partition - scores[tags].sum() - weights[_COUPLING] * positive_pairs


def _compute_unary_scores(chain: Chain, weights: np.ndarray) -> np.ndarray:
    scores = (weights[chain.spelling].sum(axis=1, dtype=np.float64) + weights[_BIAS])[
        chain.ids
    ]
    scores[1:] += weights[chain.as_previous][chain.ids[:-1]] * chain.continues
    scores[:-1] += weights[chain.as_next][chain.ids[1:]] * chain.continues
    return np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT)


def _compute_forward_odds(odds: np.ndarray, pair_potentials: np.ndarray) -> np.ndarray:
    """Return each word's odds of a positive tag, given the words up to and including it.

    The recurrence is x[t] = odds[t] * (1 + pair_potentials[t - 1] * x[t - 1]) / (1 + x[t - 1]).
    """
    return _solve_recurrence(
        odds * np.append(1.0, pair_potentials), odds, np.ones(len(odds))
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1) with an initial value of 0.

    Odd-even reduction avoids a loop over t: two steps compose into one of the same form, so the
    odd-indexed values come from a half-length recurrence and then give the even-indexed ones.
    """
    if len(a) == 1:
        return b
    a0, b0, c0 = a[:-1:2], b[:-1:2], c[:-1:2]
    a1, b1, c1 = a[1::2], b[1::2], c[1::2]
    d = c1 * b0 + 1
    values = np.empty(len(a))
    values[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) / d, (a1 * b0 + b1) / d, (c1 * a0 + c0) / d
    )
    previous = np.append(0.0, values[1:-1:2])
    values[::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values


def _extract_affix_features(
    vocabulary: pa.Array, sizes: Sequence[int], namespace: int
) -> list[np.ndarray]:
    """Return the hashed prefix feature of every word, for each byte length in `sizes`."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    prefixes = pc.binary_slice(vocabulary, 0, sizes[-1]).to_numpy(zero_copy_only=False)
    byte_columns = (
        prefixes.astype(f"S{sizes[-1]}").view(np.uint8).reshape(-1, sizes[-1]).T
    )
    hashes = np.zeros(len(lengths), np.uint64)
    features = []
    for size, column in enumerate(byte_columns, 1):
        hashes = combine_hashes(hashes, column)
        if size in sizes:
            features.append(
                np.where(
                    lengths >= size, _hash_to_feature_index(hashes, namespace), ABSENT
                )
            )
    return features


def _hash_to_feature_index(hashes: np.ndarray, namespace: int) -> np.ndarray:
    indices = combine_hashes(hashes, np.uint64(namespace)) >> np.uint64(
        64 - FEATURE_BITS
    )
    return np.maximum(indices.astype(np.int32), _COUPLING + 1)
