import random
import re

import pytest

from epitally.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
    drop_contaminated,
)
from epitally.llm.phrase_index import PhraseIndex
from tests.llm.corpus import documents, sorted_rows, lower, random_words

ITEMS_SCHEMA = "item_id long, text string"


@pytest.fixture
def indexed(spark, tmp_path):
    def build_index(rows, **options) -> PhraseIndex:
        return PhraseIndex.build(
            documents(spark, rows), str(tmp_path / "index"), **options
        )

    return build_index


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination_scan(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item in items:
            item = tokenize(item)
            size = min(ngram_size, len(item))
            ngrams = {
                tuple(item[start : start + size])
                for start in range(len(item) - size + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + size]) in ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


@pytest.mark.parametrize(("width", "vocabulary"), [(10, 300), (4, 5)])
def test_contamination_summary_matches_reference_scan(
    spark, indexed, width, vocabulary
):
    rng = random.Random(width)
    items = [
        (n, " ".join(random_words(rng, rng.randint(3, 25), vocabulary)))
        for n in range(14)
    ]
    rows = []
    for doc_id in range(80):
        excerpt = (
            rng.choice(items)[1].upper().split()[rng.randint(0, 3) : rng.randint(5, 25)]
        )
        padding = (
            " ".join(random_words(rng, rng.randint(0, 30), vocabulary))
            for _ in range(2)
        )
        rows.append((doc_id, f" {', '.join(excerpt)}. ".join(padding)))
    index = indexed(rows, segment_bytes=2000)
    matches = find_benchmark_matches(
        index, documents(spark, items, ITEMS_SCHEMA), width, block_characters=400
    )
    expected = reference_contamination_scan(rows, items, width)
    assert sorted_rows(
        summarize_contamination(index, matches).collect()
    ) == sorted_rows(expected)
    assert any(num_matched_words for _, _, num_matched_words, _ in expected)


def test_handles_edge_case_documents_and_benchmark_items(spark, indexed):
    rows = [
        (1, None),
        (2, ""),
        (3, "ends with alpha"),
        (4, "beta starts it"),
        (5, "ÉCOLE é_cole"),
    ]
    rows += [
        (None, "alpha-beta"),
        (None, "clean"),
        (6, "école"),
        (6, "école"),
        (7, "nameless"),
    ]
    rows += [(8, "filler " * 150_000 + "Alpha Beta"), (9, "echo " * 30)]
    items = [(10, "alpha beta"), (9, "alpha, beta!"), (9, "alpha, beta!"), (9, "école")]
    items += [(None, "nameless"), (1, None), (2, "?!"), (3, "echo " * 40)]
    index = indexed(rows)
    summary = summarize_contamination(
        index, find_benchmark_matches(index, documents(spark, items, ITEMS_SCHEMA))
    )
    assert sorted_rows(summary.collect()) == sorted_rows(
        reference_contamination_scan(rows, items, 10)
    )

    clean_docs = drop_contaminated(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert sorted_rows(row[:2] for row in clean_docs.collect()) == sorted_rows(
        [*rows[:5], rows[6]]
    )


def test_proximity_matches_allow_gaps_within_slop(spark, indexed):
    texts = [
        "a b c d",
        "x a b x c d",
        "a x b x c d x",
        "a x b x c x d",
        "d c b a",
        "a a b c d d",
    ]
    index = indexed([*enumerate(texts), (6, "x x x x a b"), (7, "c d")])
    items = documents(spark, [(1, "so a b c d")], ITEMS_SCHEMA)
    matches = find_benchmark_matches(index, items, window_words=4, slop=2)
    spans = sorted(matches.select("doc_id", "start", "end", "item_start").collect())
    assert spans == [(0, 0, 4, 1), (1, 1, 6, 1), (2, 0, 6, 1), (5, 1, 5, 1)]


def test_index_stores_all_term_positions(spark, indexed, tmp_path):
    indexed([(1, "To be, or not to BE")])
    postings = PhraseIndex.open(spark, str(tmp_path / "index")).postings
    positions_by_term = {
        row.term: row.positions for row in postings.collect() if row.term
    }
    assert positions_by_term == {"to": [0, 4], "be": [1, 5], "or": [2], "not": [3]}


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_has_no_matches(spark, indexed, rows, items):
    index = indexed(rows)
    summary = summarize_contamination(
        index, find_benchmark_matches(index, documents(spark, items, ITEMS_SCHEMA))
    )
    assert summary.collect() == reference_contamination_scan(rows, items, 10)
