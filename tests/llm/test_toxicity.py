import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from epitally.llm import crf, queries, toxicity
from epitally.llm.arrays import WHITESPACE, tokenize
from tests.llm.corpus import documents, sorted_rows, random_words

LABELLED_SCHEMA = "text string, toxic int"

# Synthetic insults that share a stem to mimic inflected words.
INSULTS = [
    f"grobnak{suffix}" for suffix in ("", "s", "er", "ish", "ly", "ed", "ing", "ful")
]


def make_labelled_texts(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = random_words(rng, rng.randint(5, 150))
        for _ in range(rng.randint(1, 3) if i % 5 == 0 else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 0), ("", 1), ("unlabelled grobnak", None)] + [("w1 w2", 0)] * 3
    return toxicity.fit(
        documents(spark, make_labelled_texts(1, 400) + edge_cases, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("length", range(1, 10))
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    unary_scores = rng.normal(0, 3, length)
    pairwise_scores = rng.normal(0, 2, length - 1) * (rng.random(length - 1) < 0.8)
    tags = np.array(list(product((0, 1), repeat=length)))
    pair_indicators = tags[:, :-1] * tags[:, 1:]
    weights = np.exp(tags @ unary_scores + pair_indicators @ pairwise_scores)
    unary_marginals, pairwise_marginals, log_partition = crf.forward_backward(
        unary_scores, pairwise_scores
    )
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(
        weights @ pair_indicators / weights.sum()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_marginals_are_independent_of_other_texts_in_batch(model):
    def predict_marginals(*texts: str) -> np.ndarray:
        chain = crf.Chain.of(tokenize(pa.array(texts), WHITESPACE))
        return crf.compute_marginals(chain, model.tagger.dense())

    assert predict_marginals("grobnak", "", "w1 w2", "grobnak")[1:3] == pytest.approx(
        predict_marginals("w1 w2")
    )


def test_classifies_held_out_texts(spark, model):
    held_out = make_labelled_texts(2, 300)
    scored_df = toxicity.score(
        documents(spark, enumerate(text for text, _ in held_out)), model
    )
    assert all(
        (row.score >= 0.5) == held_out[row.doc_id][1] for row in scored_df.collect()
    )


def test_edge_case_rows_and_span_offsets(spark, model):
    long_text = " ".join(random_words(random.Random(3), 200_000))
    rows = [(1, None), (2, ""), (3, "?!"), (4, long_text), (None, "w1 w2")]
    rows += [
        (None, "é😀 w1, GROBNAKEST!"),
        (5, f"{long_text} grobnak grobnaks"),
        (5, "grobnak"),
    ]
    docs = documents(spark, rows)
    scored = toxicity.score(docs, model).collect()
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    toxic_phrases = [
        [text[span.start : span.end] for span in row.spans]
        for (_, text), row in zip(rows, scored)
    ]
    assert toxic_phrases == [[]] * 5 + [
        ["GROBNAKEST"],
        ["grobnak grobnaks"],
        ["grobnak"],
    ]

    filtered_df = toxicity.drop_toxic(docs, model)
    assert sorted_rows(row[:2] for row in filtered_df.collect()) == sorted_rows(
        rows[:5]
    )
    assert filtered_df.columns == docs.columns


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    rng, rows = random.Random(4), []
    for i in range(200):
        prefix, suffix = (" ".join(random_words(rng, 10)) for _ in range(2))
        phrase = "you rat" if i % 2 else "lab rat, you see"
        spans = [(len(prefix) + 1, len(prefix) + 8)] * (i % 2)
        rows.append((f"{prefix} {phrase} {suffix}", i % 2, spans))
    schema = f"{LABELLED_SCHEMA}, toxic_spans array<struct<start: int, end: int>>"
    model = toxicity.fit(spark.createDataFrame(rows, schema))
    docs = documents(spark, [(1, "w1 you rat w2"), (2, "w1 lab rat you see w2")])
    toxic_row, clean_row = toxicity.score(docs, model).collect()
    assert [span[:2] for span in toxic_row.spans] == [(3, 10)] and clean_row.spans == []
    assert toxic_row.score > 0.5 > clean_row.score


@pytest.mark.parametrize("examples", [[], [("only clean words", 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, examples):
    model = toxicity.fit(documents(spark, examples, LABELLED_SCHEMA))
    assert (
        toxicity.score(documents(spark, [(1, "any words " * 50)]), model).first().score
        < 0.5
    )
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    scores_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labelled_df = scores_df.join(queries.table(spark, corpus_dir, "labels"), "doc_id")
    assert (
        labelled_df.agg(avg((col("predicted") == col("toxic")).cast("int"))).first()[0]
        > 0.93
    )
