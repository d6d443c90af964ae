"""Assign documents to shards using a weighted hash tree of regions, racks and shards.

At each level, every child of the current node gets a score from a hash of the key, scaled so that
the child is selected in proportion to its weight (CRUSH straw buckets; Weil et al., 2006). A child's
score is independent of its siblings. When the layout changes, a key therefore moves between two
siblings only if one of their weights changed, and adding a region only moves keys into that region.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    expr,
    from_json,
    least,
    lit,
    log,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from epitally.llm.expressions import let
from epitally.llm.frames import (
    prepare_skew_join,
    with_row_number,
    deterministic_uniform,
)

RANGE_ROWS = 1 << 16
LAPS = 4

_MIN_RANGE_BITS = 8
_TOPOLOGY_LEVELS = ("region", "rack", "number")
_NODE_TYPE_TEMPLATE = "array<struct<path: string, weight: double, below: {}>>"
_TREE_TYPE = _NODE_TYPE_TEMPLATE.format(
    _NODE_TYPE_TEMPLATE.format(_NODE_TYPE_TEMPLATE.format("int"))
)


class Shard(NamedTuple):
    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions sequentially."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
        )
        for number in range(num_shards)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for `key`. Null is a valid key; zero-weight shards get no keys."""
    if len({shard.number for shard in layout}) != len(layout):
        raise ValueError("shard numbers must be distinct")
    if not all(math.isfinite(shard.weight) and shard.weight >= 0 for shard in layout):
        raise ValueError("shard weights must be finite and not negative")
    active_shards = sorted(shard for shard in layout if shard.weight > 0)
    if not active_shards:
        raise ValueError("a layout needs a shard of positive weight")

    def score_child(child: Column, index: Column) -> Column:
        straw_length = (
            log(deterministic_uniform(lit(seed), key, child["path"])) / child["weight"]
        )
        return struct(straw_length.alias("length"), index.alias("index"))

    def select_subtree(children: Column) -> Column:
        return children[array_max(transform(children, score_child))["index"]]["below"]

    node = from_json(lit(json.dumps(_build_subtrees(active_shards))), _TREE_TYPE)
    for _ in _TOPOLOGY_LEVELS:
        node = let(node, select_subtree)
    return node


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    seed: int = 0,
    ties: Sequence[str] = ("text",),
    range_rows: int = RANGE_ROWS,
    laps: int = LAPS,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based position within the shard.

    The shard depends only on `doc_id` and the layout. Slots are ordered by a hash of the id, which
    randomizes row order within a shard. Hash ranges are numbered in parallel, with a single shuffle
    of the rows. A range that exceeds `range_rows` due to duplicate ids is sorted across several
    tasks instead.

    Rows with the same id, including null, share a shard. They are ordered by the `ties` columns and
    distributed round-robin over `laps` equal segments of the shard, so that duplicate documents do
    not appear consecutively in training. Texts may be null, empty or of any length. Existing `shard`
    and `slot` columns are replaced; other columns are preserved. Empty input yields empty output.
    """
    if laps < 1:
        raise ValueError("laps must be positive")
    doc_id = col("doc_id").cast("long")
    partition_cols = ["shard", "range"]
    sort_hash = xxhash64(lit("slot"), lit(seed), doc_id)
    range_bits = max((docs.count() // range_rows).bit_length(), _MIN_RANGE_BITS)
    sharded = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        shard_for_key(doc_id, layout, seed).alias("shard"),
        shiftright(sort_hash, 64 - range_bits).alias("range"),
        sort_hash.alias("rank"),
    )
    shard_window = Window.partitionBy("shard")
    range_offset = F.sum("count").over(shard_window.orderBy("range")) - col("count")
    window_sums = {"earlier": range_offset, "total": F.sum("count").over(shard_window)}
    range_stats = sharded.groupBy(*partition_cols).count().withColumns(window_sums)
    joined = sharded.join(prepare_skew_join(range_stats, "slot-ranges"), partition_cols)

    order_cols = ["rank", *(col("row")[name] for name in ("doc_id", *ties))]
    row_number = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        - 1
    )
    non_skewed = joined.filter(col("count") <= range_rows).withColumn(
        "number", row_number
    )
    skewed = with_row_number(
        joined.filter(col("count") > range_rows), partition_cols, order_cols
    )
    slot = _round_robin_position(col("earlier") + col("number"), col("total"), laps)
    return non_skewed.unionByName(skewed).select("row.*", "shard", slot.alias("slot"))


def write_shards(
    assigned: DataFrame, folder: str, rows_per_file: int = 1 << 16
) -> None:
    """Write the result of `assign_shards` to a new folder, as `shard=N/block=M` in slot order."""
    blocks = assigned.withColumn("block", expr(f"slot div {rows_per_file}"))
    sorted_blocks = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_blocks.write.partitionBy("shard", "block").parquet(folder)


def _round_robin_position(
    row_number: Column, total_rows: Column, num_segments: int
) -> Column:
    """Return a row's position after distributing rows round-robin and concatenating the segments."""
    segment = row_number % num_segments
    divisor = lit(num_segments)
    offset, base_size = (
        call_function("div", value, divisor) for value in (row_number, total_rows)
    )
    return segment * base_size + least(segment, total_rows % num_segments) + offset


def _build_subtrees(shards: Sequence[Shard], path: tuple = ()) -> list[dict] | int:
    """Return the subtrees under `path` with their total weights, or the shard number at a leaf."""
    if len(path) == len(_TOPOLOGY_LEVELS):
        return shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children[(*path, getattr(shard, _TOPOLOGY_LEVELS[len(path)]))].append(shard)
    return [
        {
            "path": json.dumps(child_path),
            "weight": float(sum(shard.weight for shard in child_shards)),
            "below": _build_subtrees(child_shards, child_path),
        }
        for child_path, child_shards in children.items()
    ]
