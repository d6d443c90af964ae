import random

import pytest
from pyspark.sql.functions import col, xxhash64

from epitally.llm.syncmers import (
    NON_WHITESPACE_PATTERN,
    Syncmers,
    with_fingerprints,
    fingerprint_similarity,
    find_repeated_passages,
)
from tests.llm.corpus import documents, random_words, has_python_udf


def collect_anchors(spark, scheme: Syncmers, *texts: str) -> list[list]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [anchors for (anchors,) in df.select(scheme.anchors(col("text"))).collect()]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (8, 3), (2, 1)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, k, s):
    words = random_words(random.Random(k), 400) + ["same"] * 12
    smers = [tuple(words[i : i + s]) for i in range(len(words) - s + 1)]
    hashes = spark.createDataFrame(smers).select(xxhash64("*")).collect()
    windows = {i: hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)}
    expected = [
        i for i, window in windows.items() if min(window) in (window[0], window[-1])
    ]

    (anchors,) = collect_anchors(spark, Syncmers(k, s), " ".join(words))
    assert [anchor.start for anchor in anchors] == expected
    assert (
        max(current - previous for previous, current in zip(expected, expected[1:]))
        <= k - s
    )


def test_anchors_are_context_independent(spark):
    passage = "".join(random.Random(2).choices("山川日月木火土金水😀", k=80))
    standalone, embedded = collect_anchors(
        spark, Syncmers(9, 3, NON_WHITESPACE_PATTERN), passage, f"前文{passage}后文"
    )
    in_passage = [
        (anchor.start - 2, anchor.hash)
        for anchor in embedded
        if anchor.start >= 2 and anchor.end <= 82
    ]
    assert in_passage == [(anchor.start, anchor.hash) for anchor in standalone]


def test_fingerprint_similarity_reflects_text_overlap(spark):
    rng = random.Random(3)
    first, second, third = (" ".join(random_words(rng, 600)) for _ in range(3))
    pairs = [(first, first), (f"{first} {second}", f"{first} {third}"), (first, second)]
    pairs += [(None, " "), ("", "word"), ("two words", "two\twords"), ("one", "other")]
    fingerprints = [Syncmers().fingerprint(col(name)) for name in "ab"]
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint_similarity(*fingerprints))
        .collect()
    )
    assert [value for (value,) in rows] == [
        1,
        pytest.approx(1 / 3, abs=0.04),
        0,
        1,
        0,
        1,
        0,
    ]


def test_fingerprints_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(4), 100_000))
    rows = [(1, None), (2, ""), (None, "hi"), (3, "hi"), (3, "hi")]
    rows += [(4, long_text), (5, long_text + " x y z" * 4)]
    df = with_fingerprints(documents(spark, rows))
    fingerprints = [row.fingerprint for row in df.collect()]
    assert (
        fingerprints[0] == fingerprints[1] == ""
        and fingerprints[2] == fingerprints[3] == fingerprints[4] != ""
    )
    assert (
        fingerprints[6].startswith(fingerprints[5])
        and fingerprints[6] != fingerprints[5]
        and not has_python_udf(df)
    )
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_repeated_passages_reference_first_occurrence(spark):
    passage = [f"p{n}" for n in range(60)]
    rows = [
        (n, " ".join([f"a{n}x{i}" for i in range(10 * n)] + passage + [f"z{n}"] * 3))
        for n in (1, 2, 3)
    ]
    rows += [
        rows[2],
        (None, " ".join(passage)),
        (4, None),
        (5, "nothing shared with any other"),
    ]
    repeats = sorted(find_repeated_passages(documents(spark, rows)).collect())
    assert [(row.doc_id, row.origin_id) for row in repeats] == [(2, 1), (3, 1)]
    for row in repeats:
        assert 0 <= row.start - 10 * row.doc_id == row.origin_start - 10 < 3
        assert 57 < row.end - 10 * row.doc_id <= 60
    assert find_repeated_passages(documents(spark, [])).collect() == []
