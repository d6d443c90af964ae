"""Contract tests for Parquet and JDBC keyed tables. JDBC tests use Derby embedded in Spark's JVM."""

import random
import re
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from epitally.schemas import Layout
from epitally.sinks import loads
from epitally.sinks.jdbc import Database, JdbcTable
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.views import RenamedTable
from tests.support import create_df, rows

LAYOUT = Layout(
    "name STRING, partition BIGINT, note STRING, offset BIGINT", ("name", "partition")
)
STORED_ROWS = [("口罩", 0, "kept", 2**40), ("a", 0, "old", 1), ("a", 1, "old", 1)]


@pytest.fixture
def batch(spark):
    return lambda *records: create_df(spark, records, LAYOUT.schema)


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, spark, tmp_path, database, batch):
    if request.param == "parquet":
        table = ParquetTable(spark, str(tmp_path / "table"), LAYOUT)
    else:
        table = JdbcTable(spark, database, "things", LAYOUT)
        table.create()
    assert rows(table.read()) == []
    table.upsert(batch(*STORED_ROWS))
    return table


def test_upsert_inserts_and_replaces_whole_rows_idempotently(table, batch):
    changes = [("a", 0, None, 2), ("A", 0, "new", 3)]
    for _ in range(2):
        table.upsert(batch(*changes))
        assert rows(table.read()) == sorted([*changes, STORED_ROWS[0], STORED_ROWS[2]])
    assert table.read().dtypes == batch().dtypes


def test_keys_differing_in_case_or_trailing_spaces_are_distinct(table, batch):
    for name in ("a ", "A", "a  ", "a "):
        table.upsert(batch((name, 0, name, 5)))
    assert rows(table.read().filter("partition = 0 AND name = 'a'"), "note") == [
        ("old",)
    ]
    assert [name for name, _, note, _ in rows(table.read()) if name == note] == [
        "A",
        "a ",
        "a  ",
    ]


def test_upsert_deletes_replaced_keys_missing_from_batch(table, batch):
    matched_df = table.read(matching=batch(STORED_ROWS[1]).select("name"))
    assert rows(matched_df) == STORED_ROWS[1:]
    table.upsert(batch(("a", 1, "new", 2), ("b", 0, "new", 2)), replacing=matched_df)
    assert rows(table.read()) == [
        ("a", 1, "new", 2),
        ("b", 0, "new", 2),
        STORED_ROWS[0],
    ]


def test_replace_all_overwrites_table(table, batch):
    table.replace_all(batch(("z", 0, None, 0)))
    assert rows(table.read()) == [("z", 0, None, 0)]


def test_null_key_fails_write_and_leaves_table_unchanged(table, batch):
    with pytest.raises(Exception, match="null key in column partition"):
        table.upsert(batch(("a", 0, "lost", 9), ("b", None, "lost", 9)))
    assert rows(table.read()) == sorted(STORED_ROWS)
    table.upsert(batch(("b", 0, "next", 9)))
    assert rows(table.read()) == sorted([*STORED_ROWS, ("b", 0, "next", 9)])


def test_merge_reports_action_per_row(table, batch):
    changes_df = batch(("a", 0, None, 1), ("a", 1, "old", 1), ("b", 0, None, 5))
    actions = [row[-1] for row in rows(loads.merge_into(table, changes_df))]
    assert actions == ["replaced", "same", "inserted", "untouched"]
    rerun_rows = rows(loads.merge_into(table, changes_df))
    assert [row[-1] for row in rerun_rows] == ["same", "same", "same", "untouched"]
    assert rows(table.read()) == [row[:-1] for row in rerun_rows]


def test_upsert_if_newer_ignores_stale_rows(table, batch):
    updates_df = batch(("a", 0, "older", 0), ("a", 1, "newer", 2), ("b", 0, "first", 0))
    loads.upsert_if_newer(table, updates_df, order=["offset"])
    assert [row[2] for row in rows(table.read())] == ["old", "newer", "first", "kept"]


def test_replace_groups_overwrites_groups_present_in_batch(table, batch):
    for _ in range(2):
        assert rows(
            loads.replace_groups(table, batch(("a", 7, "new", 0)), ["name"])
        ) == [("a",)]
        assert rows(table.read()) == [("a", 7, "new", 0), STORED_ROWS[0]]


def test_key_columns_must_exist_in_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="keys"):
        ParquetTable(spark, str(tmp_path), Layout("a INT", ("b",)))


def test_compaction_preserves_data_and_deletes_only_own_directories(
    spark, tmp_path, batch
):
    ParquetTable(spark, str(tmp_path), LAYOUT).upsert(batch(*STORED_ROWS))
    (tmp_path / "notes.txt").write_text("not the table's")
    existing_paths = set(tmp_path.iterdir())

    table = ParquetTable(
        spark, str(tmp_path), LAYOUT, fold_every=3, retention=timedelta(0)
    )
    expected = {row[:2]: row for row in STORED_ROWS}
    rng = random.Random(0)
    for version in range(2, 22):
        snapshot_df = table.read()
        expected_snapshot = sorted(expected.values())
        upserted_row, deleted_row = (
            ("a", key, None, version) for key in rng.sample(range(6), 2)
        )
        table.upsert(batch(upserted_row), replacing=batch(deleted_row))
        expected[upserted_row[:2]] = upserted_row
        expected.pop(deleted_row[:2], None)
        assert rows(snapshot_df) == expected_snapshot

    assert rows(ParquetTable(spark, str(tmp_path), LAYOUT).read()) == sorted(
        expected.values()
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert existing_paths <= set(tmp_path.iterdir())
    assert len(list(tmp_path.iterdir())) < 10


def test_snapshot_is_readable_after_overwrites_until_retention_expires(
    spark, tmp_path, batch
):
    table = ParquetTable(spark, str(tmp_path), LAYOUT)
    table.upsert(batch(*STORED_ROWS))
    snapshot_df = table.read()
    for version in range(4):
        table.replace_all(batch(("z", 0, None, version)))
    assert rows(snapshot_df) == sorted(STORED_ROWS) and table.expired_folders() == []

    reopened_table = ParquetTable(spark, str(tmp_path), LAYOUT, retention=timedelta(0))
    assert reopened_table.expired_folders() == sorted(map(str, tmp_path.iterdir()))[:-1]


def test_read_prunes_unrequested_slices(spark, tmp_path, batch):
    table = ParquetTable(
        spark, str(tmp_path), LAYOUT, fold_every=2, slice_by=-col("partition")
    )
    for row in [*STORED_ROWS, ("a", 1, "new", 2), ("b", 0, "new", 2)]:
        table.upsert(batch(row))
    assert rows(table.read(slices={-1})) == [("a", 1, "new", 2)]
    assert len(table.read(slices={-1}).inputFiles()) == 1
    assert rows(table.read(slices=set())) == [] and table.read().count() == 4


def test_key_filter_is_pushed_down_to_every_scan(spark, tmp_path, batch, capsys):
    table = ParquetTable(spark, str(tmp_path), LAYOUT)
    for row in STORED_ROWS:
        table.upsert(batch(row))
    table.read().filter("partition >= 1").explain("formatted")
    scans = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert len(scans) == 3 and all(
        "GreaterThanOrEqual(partition,1)" in scan for scan in scans
    )


def test_database_failure_rolls_back_entire_write(spark, database, batch):
    table = JdbcTable(spark, database, "things", LAYOUT)
    table.create()
    table.upsert(batch(*STORED_ROWS))
    database.transaction(
        spark, 'CREATE UNIQUE INDEX once ON things ("partition", "name")'
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.replace_all(batch(("b", 0, "twice", 1), ("b", 0, "twice", 2)))
    assert rows(table.read()) == sorted(STORED_ROWS)
    catalog_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").filter(
        "TABLETYPE = 'T'"
    )
    assert rows(catalog_df, "TABLENAME") == [("THINGS",)]


def test_renamed_table_maps_database_column_names(spark, database, batch):
    db_schema = "item STRING, partition BIGINT, order STRING, offset BIGINT"
    jdbc_table = JdbcTable(
        spark, database, "things", Layout(db_schema, ("item", "partition"))
    )
    jdbc_table.create()
    table = RenamedTable(jdbc_table, LAYOUT, {"name": "item", "note": "order"})
    table.upsert(batch(*STORED_ROWS))
    stored_df = spark.read.jdbc(database.url, "things")
    assert stored_df.columns == ["item", "partition", "order", "offset"]
    assert rows(table.read().filter("name = 'a'"), "note") == [("old",), ("old",)]


def test_jdbc_table_supports_partitioned_reads(spark, database, batch):
    predicates = [f'MOD("partition", 2) = {remainder}' for remainder in range(2)]
    table = JdbcTable(spark, database, "things", LAYOUT, read_splits=predicates)
    table.create()
    table.upsert(batch(*STORED_ROWS))
    partitioned_df = table.read().selectExpr(
        "name", "partition", "spark_partition_id()"
    )
    assert rows(partitioned_df) == [("a", 0, 0), ("a", 1, 1), ("口罩", 0, 0)]


@pytest.mark.parametrize("vendor", ["mysql", "mariadb"])
def test_mysql_uses_backtick_quoting_and_binary_comparison(vendor):
    # The URL and password are dummy test values.
    database = Database(f"jdbc:{vendor}://db.invalid/serving", {"password": "made-up"})
    assert database.quote("offset") == "`offset`"
    assert "_bin" in database.write_options()["createTableOptions"]
    assert database.same_text("a", "b") == "CAST(a AS BINARY) = CAST(b AS BINARY)"
    assert "made-up" not in repr(database)
