import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from epitally.llm import mixing
from tests.llm.corpus import split_on_whitespace, documents, sorted_rows, has_python_udf

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mixing_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    targets, budget, uncapped = {}, sum(sizes.values()), dict(weights)
    while uncapped:
        allocations = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets


def test_sampled_sizes_approximate_redistributed_targets(spark):
    rng = random.Random(1)
    sources = (
        ["B"] * 2 + ["a"] * 200 + ["b"] * 60 + ["z"] * 25 + ["é"] * 40 + [None] * 30
    )
    rows = [
        (n, "word " * rng.randint(0, 40), source) for n, source in enumerate(sources)
    ]
    rows += [(1000, None, "silent"), (1001, " \t\n", "silent")]
    docs = documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA)

    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    weight_by_source = dict(weights.collect())
    assert weight_by_source == {
        "B": 5,
        "a": 2,
        "b": 1,
        "silent": 5,
        "z": 2,
        "é": 1,
        None: 5,
    }

    plan_df = mixing.Mixture(weights).plan(docs)
    plan = plan_df.collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert (
            row.size == len(split_on_whitespace(row.text))
            and row.taken == row.size * row.copies
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_mixing_targets(sizes, weight_by_source)
    for row in plan:
        assert (
            row.source_size == sizes[row.source]
            and row["key"] == row["odd.name"] == "extra"
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 20
        assert (
            row.copies <= 3
            and 0 <= row.copies - row.target // max(row.source_size, 1) <= 1
        )
    assert len(plan) == len(rows) and not has_python_udf(plan_df)

    mixed_df = mixing.Mixture(weights).apply(docs.repartition(5))
    expected = [(row.doc_id, "extra") for row in plan for _ in range(row.copies)]
    assert sorted_rows(mixed_df.select("doc_id", "size").collect()) == sorted_rows(
        expected
    )
    assert mixed_df.columns == docs.columns


def test_quality_weights_sampling_probability(spark):
    docs = spark.range(6000).select(
        col("id").alias("doc_id"), lit("word").alias("text"), lit("web").alias("source")
    )
    weights = spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA)
    quality = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    plan = (
        mixing.Mixture(weights, quality=quality, total_share=0.4).plan(docs).collect()
    )
    high_quality, low_quality = (
        sum(row.copies for row in plan if row.doc_id % 2 == parity) for parity in (0, 1)
    )
    assert high_quality + low_quality == 2400
    assert 1 - high_quality / 3000 == pytest.approx(
        (1 - low_quality / 3000) ** 3, abs=0.05
    )


def test_edge_case_rows_and_weights(spark):
    rows = [(1, "a b", "twice")] * 2 + [
        (None, "a", "nameless"),
        (None, "b", "nameless"),
    ]
    rows += [(2, "x " * 100_000, "unlisted"), (3, "a", "negative"), (4, "a", "nan")]
    weights = [("twice", 1.0), ("twice", 1.0), ("nameless", 1.0), ("absent", 9.0)]
    weights += [("negative", -1.0), ("nan", float("nan")), ("unlisted", None)]
    quality = when(col("doc_id") == 1, float("nan"))
    mixture = mixing.Mixture(
        spark.createDataFrame(weights, WEIGHTS_SCHEMA), quality=quality
    )
    plan_df = mixture.plan(documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
    expected = [(1, 3), (1, 3), (None, 3), (None, 3), (2, 0), (3, 0), (4, 0)]
    assert sorted_rows(plan_df.select("doc_id", "copies").collect()) == sorted_rows(
        expected
    )


def test_empty_input(spark):
    docs = documents(spark, [], SOURCED_DOCUMENTS_SCHEMA)
    assert (
        mixing.Mixture(mixing.assign_cyclic_weights(docs, (1,))).plan(docs).collect()
        == []
    )
