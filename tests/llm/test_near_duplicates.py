import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import stars, tiles
from epitally.llm.minhash import SIGNATURE_DTYPE, MinHash
from epitally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    split_on_whitespace,
    documents,
    sorted_rows,
    lower,
    random_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and first
        and 100 * len(first & second) >= 80 * len(first | second)
    ]
    roots = reference_connected_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return words


def make_near_duplicate_corpus() -> list[tuple]:
    """Generate near-threshold clusters, a chain of successive edits, and texts sharing a passage."""
    rng = random.Random(5)
    passage, revision = random_words(rng, 70), random_words(rng, 100)
    texts = [passage + random_words(rng, rng.randint(5, 30)) for _ in range(60)]
    for base_words in (random_words(rng, 120), random_words(rng, 120)):
        texts += [
            apply_random_edits(rng, base_words, rng.randint(1, 7)) for _ in range(60)
        ]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(40)]
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    "scheme",
    [MinHash(shingle_words=2), MinHash(), MinHash(shingle_words=2, bands=10, rows=1)],
)
def test_groups_match_brute_force(spark, scheme):
    rows = make_near_duplicate_corpus()
    actual = near_duplicate_groups(
        documents(spark, rows), scheme, tile_side=8
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        brute_force_duplicate_groups(rows, scheme.shingle_words)
    )


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    boilerplate = " ".join(f"common{n}" for n in range(100))
    rows = [
        (n, boilerplate + "".join(f" own{n}x{i}" for i in range(16)))
        for n in range(400)
    ]
    rows += [(400, rows[398][1] + " and more"), (401, rows[399][1].rsplit(" ", 3)[0])]
    assignment_counts = []
    original_links = tiles.links

    def links_spy(tile_assignments, **tables):
        assignment_counts.append(tile_assignments.count())
        return original_links(tile_assignments, **tables)

    monkeypatch.setattr(tiles, "links", links_spy)
    scheme = MinHash(shingle_words=2, bands=10, rows=1)
    actual = near_duplicate_groups(
        documents(spark, rows), scheme, tile_side=8
    ).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_duplicate_groups(rows, 2))
    assert {row.doc_id for row in actual if not row.kept} == {
        400,
        401,
    } and assignment_counts[-1] < 50


def make_edge_case_rows() -> list[tuple]:
    long_doc = random_words(random.Random(6), 60_000, vocabulary=10**6)
    rows = [(1, None), (2, None), (3, ""), (4, " \n"), (5, "Word"), (6, "word\t")]
    rows += [(7, "É"), (8, "é")]
    rows += [(9, "a b c d e"), (10, "a b c d e f"), (11, "p q r s"), (12, "p q r s t")]
    rows += [(None, "word"), (None, "word"), (13, "twice told"), (13, "twice told")]
    rows += [
        (14, "one side"),
        (15, "one side"),
        (15, "other side"),
        (-16, "other side"),
    ]
    rows += [
        (17, " ".join(long_doc)),
        (18, " ".join(long_doc[:55_000])),
        (19, " ".join(long_doc[:30_000])),
    ]
    return rows


def test_edge_case_rows(spark):
    actual = near_duplicate_groups(
        documents(spark, make_edge_case_rows()), MinHash(shingle_words=2)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        brute_force_duplicate_groups(make_edge_case_rows(), 2)
    )
    assert {row.doc_id for row in actual if not row.kept} == {6, 10, 14, 15, 18}


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, None, None, 13, -16, 17, 19]
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        zip(expected)
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_signature_agreement_estimates_jaccard_similarity():
    scheme, agreements = MinHash(shingle_words=1), []
    for trial in range(40):
        words = [f"t{trial}w{n}" for n in range(500)]
        shingle_sets = scheme.shingle_sets(
            pa.array([" ".join(words[:450]), " ".join(words[50:])])
        )
        first, second = (
            np.frombuffer(scheme.signature(shingle_set), SIGNATURE_DTYPE)
            for shingle_set in shingle_sets
        )
        agreements.append((first == second).mean())
    assert np.mean(agreements) == pytest.approx(0.8, abs=0.015)
    assert (
        np.std(agreements) < 0.035
        and min(agreements) * scheme.hashes > scheme.least_agreement
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(7).sample(range(100), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7000, 7000),
    ]
    components_df = stars.find_connected_components(
        spark.createDataFrame(edges + edges[:5], "a long, b long")
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
