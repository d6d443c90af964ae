import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epitally.llm.language_model import InterpolatedModel
from tests.llm.corpus import split_on_whitespace, documents, lower, random_words

FLAGGED_DOCUMENTS_SCHEMA = "doc_id long, text string, learn boolean"
START, END = " start", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_on_whitespace(lower(text)), END]


def extract_trigrams(text: str | None) -> list[tuple]:
    padded = [START, START, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceTrigramModel:
    """Pure-Python reference for a trigram model's probability estimates and weight buckets."""

    def __init__(self, texts: list):
        ngrams = [
            ngram[offset:]
            for text in texts
            for ngram in extract_trigrams(text)
            for offset in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = {ngram[0] for ngram in self.grams if len(ngram) == 1}

    def estimates(self, trigram: tuple, vocab_size: int) -> tuple[int, list[float]]:
        bucket, estimates = 0, [1 / (vocab_size + 1)]
        for order in (1, 2, 3):
            context_count = self.contexts[trigram[-order:-1]]
            estimates.append(self.grams[trigram[-order:]] / max(context_count, 1))
            if context_count:
                bucket = 64 * order + (context_count.bit_length() if order > 1 else 0)
        return bucket, estimates


def make_markov_texts(count: int) -> list[str]:
    """Generate texts in which most words are determined by the previous two."""
    rng, texts = random.Random(8), []
    for _ in range(count):
        words = random_words(rng, 2, 30)
        for _ in range(rng.randint(0, 60)):
            words += random_words(
                random.Random(str(words[-2:])) if rng.random() < 0.6 else rng, 1, 30
            )
        texts.append(" ".join(words))
    return texts


def assert_scores_match(rows: list[tuple], model: InterpolatedModel) -> list:
    reference = ReferenceTrigramModel([text for _, text, is_train in rows if is_train])
    total_tokens = reference.contexts[()]
    vocab_size = len(reference.vocabulary)
    assert model.corpus.totals[1:] == (total_tokens, vocab_size)
    expected = []
    for doc_id, text, is_train in rows:
        counts = [reference.grams[(token,)] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for count in counts
        )
        token_estimates = [
            reference.estimates(trigram, vocab_size)
            for trigram in extract_trigrams(text)
        ]
        score = sum(
            math.log10(model.weights[bucket] @ estimates)
            for bucket, estimates in token_estimates
        )
        expected.append(
            (
                doc_id,
                bool(is_train),
                len(counts),
                np.count_nonzero(counts),
                unigram_score,
                score,
            )
        )
    actual = model.scores().collect()
    assert len(actual) == len(rows)
    sorted_results = (
        sorted(result, key=lambda row: str(row[:3])) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert tuple(actual_row) == pytest.approx(expected_row)
    return actual


@pytest.fixture(scope="module")
def chained(spark):
    rows = [(n, text, n % 5 != 1) for n, text in enumerate(make_markov_texts(120))]
    docs = documents(spark, rows, FLAGGED_DOCUMENTS_SCHEMA)
    return rows, InterpolatedModel.fit(docs, col("learn"), segment_bytes=1500)


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_data(chained):
    held_out = [row for row in assert_scores_match(*chained) if not row.trained_on]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.unigram_score for row in held_out
    )


def test_weights_are_near_leave_one_out_optimum(chained):
    rows, model = chained
    texts = [text for _, text, is_train in rows if is_train]
    vocab_size = len(ReferenceTrigramModel(texts).vocabulary)
    token_estimates = []
    for i, text in enumerate(texts):
        leave_one_out = ReferenceTrigramModel(texts[:i] + texts[i + 1 :])
        token_estimates += [
            leave_one_out.estimates(trigram, vocab_size)
            for trigram in extract_trigrams(text)
        ]
    buckets, estimates = map(np.array, zip(*token_estimates))
    em_weights = np.full_like(model.weights, 0.25)
    for _ in range(300):
        weighted_probs = em_weights[buckets] * estimates
        em_weights = np.full_like(em_weights, 1e-12)
        np.add.at(
            em_weights,
            buckets,
            weighted_probs / weighted_probs.sum(axis=1, keepdims=True),
        )
        em_weights /= em_weights.sum(axis=1, keepdims=True)
    log_likelihoods = [
        np.log((w[buckets] * estimates).sum(axis=1)).mean()
        for w in (model.weights, em_weights)
    ]
    assert log_likelihoods[0] == pytest.approx(log_likelihoods[1], abs=0.02)
    assert model.weights.sum(axis=1) == pytest.approx(1)


def test_probabilities_sum_to_one_for_each_context(chained):
    rows, model = chained
    reference = ReferenceTrigramModel([text for _, text, is_train in rows if is_train])
    for context in [
        (START, START),
        (START, "w1"),
        ("w1", "w1"),
        ("new", "w2"),
        ("w1", "new"),
    ]:
        trigrams = [(*context, word) for word in [*reference.vocabulary, "unknown"]]
        token_estimates = [
            reference.estimates(trigram, len(reference.vocabulary))
            for trigram in trigrams
        ]
        assert sum(
            model.weights[bucket] @ estimates for bucket, estimates in token_estimates
        ) == pytest.approx(1)


def test_weights_are_independent_of_held_out_rows_and_segment_size(spark, chained):
    rows, model = chained
    train_df = documents(
        spark, [row for row in rows if row[2]], FLAGGED_DOCUMENTS_SCHEMA
    )
    assert np.array_equal(
        InterpolatedModel.fit(train_df, lit(True)).weights, model.weights
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            (1, None, True),
            (2, " ", False),
            (None, "A b", True),
            (3, "a B", None),
            (6, "É é", False),
        ]
        + [(4, "b a b", True)] * 2
        + [(5, "a b c " * 40_000, True)],
        [(1, "never trained", False)],
        [(1, "only one", True)],
        [],
    ],
)
def test_edge_case_rows(spark, rows):
    assert_scores_match(
        rows,
        InterpolatedModel.fit(
            documents(spark, rows, FLAGGED_DOCUMENTS_SCHEMA), col("learn")
        ),
    )
