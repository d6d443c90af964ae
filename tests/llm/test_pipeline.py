import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, random_words

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return each stage's output rows for a synthetic corpus in which "grobnak" is toxic."""
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 120)) for _ in range(90)]
    benchmark_text = " ".join(random_words(rng, 20))
    texts[:12] = [text.replace(" ", " grobnak ", 3) for text in texts[:12]]
    texts[20], texts[21], texts[22] = (
        texts[15],
        texts[15] + " indeed",
        f"{texts[22]} {benchmark_text}",
    )
    rows = [
        (n, text, ["big", "big", "small", None][n % 4]) for n, text in enumerate(texts)
    ]
    rows += [
        rows[30],
        (100, None, "big"),
        (101, "", "big"),
        (None, "no id at all", "big"),
    ]
    rows += [
        (None, f"no id {benchmark_text}", None),
        (102, " ".join(random_words(rng, 50_000)), "big"),
    ]
    labels = [(n, int(n < 12)) for n in range(2, 70)] + [(70, None)]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        results[name] = docs.collect()
    return results


@pytest.mark.parametrize(
    ("before", "after", "gone"),
    [
        ("input", "toxicity", range(12)),
        ("toxicity", "near_duplicates", [20, 21, 30]),
        ("near_duplicates", "decontamination", [22, None]),
    ],
)
def test_filter_stage_removes_only_expected_rows(stages, before, after, gone):
    assert not Counter(stages[after]) - Counter(stages[before])
    removed = (Counter(stages[before]) - Counter(stages[after])).elements()
    assert Counter(row.doc_id for row in removed) == Counter(gone)


def test_small_sources_are_upsampled_and_every_copy_is_assigned_a_slot(stages):
    copies = Counter(stages["mixing"])
    assert copies.keys() <= set(stages["decontamination"])
    assert all(
        copies[row] == 3 for row in stages["decontamination"] if row.source != "big"
    )
    assert max(count for row, count in copies.items() if row.source == "big") == 1

    mixed, sharded = (
        Counter(row[:3] for row in stages[name]) for name in ("mixing", "sharding")
    )
    assert sharded == mixed
    shard_sizes = Counter(row.shard for row in stages["sharding"])
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in stages["sharding"]) == expected_slots


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
