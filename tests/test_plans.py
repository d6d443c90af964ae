"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from epitally.operators import offsets
from epitally.operators.joins import broadcast_if_small
from epitally.plans.catalog import named_queries
from tests.support import make_message

QUERIES = named_queries()


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "decode_reports",
        "explode_history",
        "supply_ledger",
        "imported_top_provinces",
        "city_hotspots",
        "province_city_reconciliation",
        "missing_city_reports",
        "zero_case_streaks",
    ],
)
def test_log_is_scanned_and_parsed_once_without_python_udfs(spark, messy_capture, name):
    plan = get_final_plan(QUERIES[name](spark, messy_capture))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"from_json\(StructField\((?:provinceName|name),", plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["resume_from_offsets", "late_message_profile", "consumer_lag"]
)
def test_offset_queries_do_not_read_payloads(spark, messy_capture, name):
    assert "value#" not in get_final_plan(QUERIES[name](spark, messy_capture))


def test_offset_lookup_filters_are_pushed_down(spark, messy_capture):
    plan = get_final_plan(QUERIES["offset_lookup"](spark, messy_capture))
    assert "EqualTo(groupid,ledger), EqualTo(topic,supplies)" in plan


def test_stored_offset_filters_are_pushed_down_to_log_scan(
    spark, messy_capture, capsys
):
    QUERIES["resume_from_offsets"](spark, messy_capture).explain("formatted")
    scans = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert any("GreaterThanOrEqual(offset,150)" in scan for scan in scans)


@pytest.mark.parametrize("partitions", [60, 900])
def test_offset_filter_on_many_partitions_stays_within_jit_limit(
    spark, inbox, capsys, partitions
):
    max_jit_method_bytes = 8000
    partition_ids = range(0, 2 * partitions, 2)
    inbox.deliver(
        [
            make_message(None, offset, partition)
            for partition in partition_ids
            for offset in (6, 7)
        ]
    )
    positions_df = offsets.positions_from_dict(
        spark, {("supplies", partition): 7 for partition in partition_ids}
    )
    pending_df = offsets.filter_pending_messages(inbox.log.read(), positions_df).select(
        "partition", "offset"
    )
    assert sorted(pending_df.collect()) == [
        (partition, 7) for partition in partition_ids
    ]

    pending_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= max_jit_method_bytes
    pending_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(offset,7\)", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", ["imported_top_provinces", "city_hotspots"])
def test_top_n_queries_apply_limit_before_shuffle(spark, messy_capture, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(QUERIES[name](spark, messy_capture))
    )


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    def has_broadcast_hint(df, limit):
        analyzed_plan = broadcast_if_small(df, limit)._jdf.queryExecution().analyzed()
        return "broadcast" in analyzed_plan.toString()

    assert has_broadcast_hint(spark.range(10), 1000)
    assert not has_broadcast_hint(spark.range(100), 1000)
    for column_expr in (
        "text",
        "struct(text)",
        "array(struct(text), null)",
        "map(id, array(text))",
    ):
        for length, should_broadcast in ((20, True), (2000, False)):
            text_df = spark.range(1).selectExpr("id", f"repeat('x', {length}) AS text")
            assert (
                has_broadcast_hint(
                    text_df.selectExpr(f"{column_expr} AS `odd.name`"), 1000
                )
                == should_broadcast
            )
