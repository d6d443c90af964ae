"""Test the named queries on the sample corpus, extended with edge-case rows."""

import zlib
from collections import Counter

import duckdb
import pytest

from epitally.llm import __main__ as command_line
from epitally.llm import queries, sql
from tests.llm.corpus import split_on_whitespace
from tests.support import rows

EDGE_CASE_ROWS = {
    "documents": "(VALUES (-1, NULL), (-2, ''), (-3, 'Short'), (-4, 'short')) odd(doc_id, text)",
    "benchmark": "(VALUES (-1, NULL), (1000, 'SHORT!')) odd(item_id, text)",
    "pages": "(VALUES (-1, NULL), (-2, ''), (-3, 'é'), (-4, 'é')) odd(page_id, html)",
}


@pytest.fixture(scope="module")
def database(data_root):
    with duckdb.connect() as connection:
        for name, edge_cases in EDGE_CASE_ROWS.items():
            sample_path = data_root / "sf0.001" / f"{name}.parquet"
            connection.sql(
                f"CREATE TABLE {name} AS FROM '{sample_path}' UNION ALL BY NAME FROM {edge_cases}"
            )
        yield connection


@pytest.fixture(scope="module")
def corpus(database, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in EDGE_CASE_ROWS:
        database.table(name).write_parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str]:
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_groups", "warc_round_trip"]
)
def test_matches_sql(spark, database, corpus, name):
    result = getattr(queries, name)(spark, corpus)
    expected = database.sql(getattr(sql, name.upper())).to_arrow_table()
    assert result.columns == expected.column_names and rows(result) == rows(expected)


def test_source_mix_allocates_full_word_budget(spark, corpus, texts):
    mix = queries.source_mix(spark, corpus).collect()
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len(split_on_whitespace(text)) for doc_id, text in texts.items()
    }
    targets = {row.source: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mix))
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, corpus, texts):
    scores = queries.language_model_scores(spark, corpus).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    train_tokens = sum(
        len(split_on_whitespace(texts[doc_id])) + 1
        for doc_id in texts.keys() - held_out_ids
    )
    assert {row.train_tokens for row in scores} == {train_tokens}
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_cli_writes_shard_manifest(spark, corpus, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["shard_manifest", corpus, str(tmp_path / "manifest")])
    manifest = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert Counter(row.doc_id for row in manifest) == Counter(texts.keys())
    for row in manifest:
        encoded = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 1, zlib.crc32(encoded))
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)
