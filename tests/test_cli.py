import uuid

import pytest

from epitally import cli
from epitally.plans.catalog import named_queries
from tests.support import (
    BOUGHT,
    assert_matches_sql,
    make_messages,
    make_movement,
    make_province_report,
)


@pytest.fixture
def run(spark, monkeypatch, capfd):
    """Run a CLI command in the test Spark session and return its stdout with spaces removed."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capfd.readouterr().out.replace(" ", "")

    return run_command


def test_report_service_writes_to_directory(run, inbox, work):
    inbox.deliver(
        make_messages(make_province_report("d", n, confirmedCount=n) for n in (3, 4))
    )
    table_args = ["--tables", work.folder]
    run(
        "reports",
        inbox.folder,
        *table_args,
        "--restart-dir",
        work.restart_dir,
        "--refresh",
        "drain",
    )
    assert "|d|0|7|0|0|0|" in run("show", "totals", *table_args)
    assert run("expired", *table_args) == ""


def test_supply_service_writes_to_jdbc_database(run, inbox, work):
    table_args = ["--tables", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"]
    options = [
        "--restart-dir",
        work.restart_dir,
        "--refresh",
        "drain",
        "--missing",
        "earliest",
    ]
    run("create-tables", "ledger", "offsets", "supply_rejects", *table_args)
    for first_offset in (2**32, 2**32 + 2):
        inbox.deliver(
            make_messages([make_movement("口罩/个", BOUGHT, 5), None], first_offset)
        )
        run(
            "supplies",
            inbox.folder,
            *table_args,
            *options,
            "--jdbc-option",
            "batchsize=10",
        )
    assert "|口罩/个|10|0|0|0|0|10|" in run("show", "ledger", *table_args)
    assert f"|supplies|0|ledger|{2**32 + 4}|" in run("show", "offsets", *table_args)
    assert run("show", "supply_rejects", *table_args).count("|empty|") == 2


def test_service_supports_custom_table_and_column_names(run, inbox, work):
    table_args = [
        "--tables",
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "--key-length",
        9,
    ]
    table_args += ["--table", "ledger=depot", "--column", "ledger.stock=kc"]
    table_args += ["--column", "ledger.name=item"]
    table_args += [
        "--read-split",
        'ledger="kc" < 7',
        "--read-split",
        'ledger="kc" >= 7',
    ]
    restart_args = ["--restart-dir", work.restart_dir]
    run("create-tables", "ledger", "offsets", "supply_rejects", "redriven", *table_args)
    movements = [
        ("mask", BOUGHT, 5),
        ("a name that is too long", BOUGHT, 1),
        ("mask", "bought", 30),
    ]
    inbox.deliver(make_messages(make_movement(*fields) for fields in movements))

    options = ["--refresh", "drain", "--missing", "earliest", "--rows", 5]
    assert "|mask|5|" in run(
        "supplies", inbox.folder, *table_args, *restart_args, *options
    )
    assert "|long_key|" in run("show", "supply_rejects", *table_args)
    run("redrive", *table_args, *restart_args, "--correction", f"bought={BOUGHT}")
    run("rewind", inbox.folder, *table_args, *restart_args, "--to", "2024-01-01")
    output = run("show", "ledger", *table_args)
    assert (
        "|item|purchased|" in output
        and "|kc|" in output
        and "|mask|30|0|0|0|0|30|" in output
    )


def test_monitor_prints_streams(run, inbox, work):
    inbox.deliver(make_messages([make_movement("mask", BOUGHT, 5)]))
    options = ["--restart-dir", work.restart_dir, "--refresh", "drain"]
    assert "|mask|5|" in run("monitor", inbox.folder, inbox.folder, *options)


def test_query_prints_or_writes_result(run, spark, messy_capture, work):
    assert "|supplies|0|150|" in run("query", "offset_lookup", messy_capture)
    run("query", "offset_lookup", messy_capture, "--output", work.path("out"))
    assert_matches_sql(
        spark.read.parquet(work.path("out")), "offset_lookup", messy_capture
    )


def test_list_prints_all_named_queries(run):
    assert [line.partition(":")[0] for line in run("list").splitlines()] == list(
        named_queries()
    )
