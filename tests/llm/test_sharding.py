from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from epitally.llm.sharding import (
    LAPS,
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import documents, sorted_rows, has_python_udf

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *layouts) -> list[tuple]:
    return (
        spark.range(NUM_KEYS)
        .select(*(shard_for_key(col("id"), layout) for layout in layouts))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(0, "east", "a", 1),
        Shard(1, "east", "a", 3),
        Shard(2, "east", "b", 2),
    ]
    layout += [Shard(7, "west", "a", 4), Shard(9, "west", "b", 0)]
    counts = Counter(shard for (shard,) in collect_shard_assignments(spark, layout))
    assert 9 not in counts
    for shard in layout:
        assert counts[shard.number] / NUM_KEYS == pytest.approx(
            shard.weight / 10, abs=0.012
        )


def test_adding_region_moves_keys_only_to_new_region(spark):
    moves = [
        new
        for old, new in collect_shard_assignments(
            spark, build_uniform_layout(8), build_uniform_layout(9)
        )
        if old != new
    ]
    assert set(moves) == {8} and len(moves) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    layout = build_uniform_layout(8)
    redistributed = [
        layout[0]._replace(weight=1.5),
        layout[1]._replace(weight=0.5),
        *layout[2:],
    ]
    upweighted = [layout[0]._replace(weight=3.0), *layout[1:]]
    rows = collect_shard_assignments(
        spark, layout, redistributed, upweighted, layout[::-1]
    )
    assert {(old, new) for old, new, _, _ in rows if old != new} == {(1, 0)}
    moves = {(old, new) for old, _, new, _ in rows if old != new}
    assert all(
        new < 4 if old >= 4 else new < 2 if old >= 2 else new == 0 for old, new in moves
    )
    assert all(old == reordered for old, _, _, reordered in rows)


def test_slots_are_contiguous_regardless_of_input_and_range_size(spark, tmp_path):
    rows = [(n, f"text {n % 7}") for n in range(300)] + [(5, "again")] * 3
    rows += [(None, "b"), (None, "a"), (400, None), (401, ""), (402, "long " * 200_000)]
    docs = documents(spark, rows)
    assigned_df = assign_shards(docs, build_uniform_layout(8))
    columns = "doc_id", "text", "shard", "slot"
    assignments = assigned_df.select(*columns, "rank").collect()
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert sorted_rows(row[:2] for row in assignments) == sorted_rows(rows)
    assert {row.rank for row in assignments} == {"extra"} and not has_python_udf(
        assigned_df
    )

    small_ranges_df = assign_shards(
        docs.repartition(4), build_uniform_layout(8), range_rows=1
    ).select(*columns)
    write_shards(small_ranges_df, str(tmp_path / "shards"), rows_per_file=32)
    read_back = spark.read.parquet(str(tmp_path / "shards")).select(*columns).collect()
    assert sorted_rows(read_back) == sorted_rows(row[:4] for row in assignments)


def test_document_copies_are_spaced_apart_within_shard(spark):
    docs = documents(spark, [(n, "text") for n in range(201) for _ in range(n % 3 + 1)])
    assignments = assign_shards(docs, build_uniform_layout(2)).collect()
    shard_sizes = Counter(row.shard for row in assignments)
    slots_by_doc = defaultdict(list)
    for row in assignments:
        slots_by_doc[row.shard, row.doc_id].append(row.slot)
    for (shard, _), slots in slots_by_doc.items():
        assert all(
            b - a >= shard_sizes[shard] // LAPS - 1 for a, b in pairwise(sorted(slots))
        )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), build_uniform_layout(3)).collect() == []


@pytest.mark.parametrize(
    "layout",
    [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a", -1)], [Shard(0, "r", "a")] * 2],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)
