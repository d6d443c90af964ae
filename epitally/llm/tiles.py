"""Compare documents within arbitrarily large buckets by splitting the work into bounded tiles.

A tile compares each document on its left side with those on its right side. Pairs are screened by
signature, and the remaining candidates are verified against their full shingle sets. Each row of
`seats` assigns a document to one side of a tile. Documents are identified by `node`, and two
documents in the same `component` are never compared.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from epitally.llm.arrays import rebatch_by_size
from epitally.llm.expressions import index_range
from epitally.llm.frames import prepare_skew_join, map_rows
from epitally.llm.minhash import BATCH_BYTES, SIGNATURE_DTYPE, MinHash

# Each tile adds only one copy of its pivot, so tiles can be small enough to balance the load.
_PIVOT_TILE_ROWS = 32

_TILE = ("bucket", "band", "left_block", "right_block")
_SCREENED = pa.schema(
    {
        **dict.fromkeys(_TILE, pa.int64()),
        "is_right": pa.bool_(),
        "node": pa.int64(),
        "component": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_LINK = pa.schema({"a": pa.int64(), "b": pa.int64()})


def build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair one pivot with a block of the documents sharing any bucket with it."""
    non_pivots = members.filter(col("node") != col("pivot"))
    pairs = non_pivots.groupBy("pivot", "node").agg(F.max("size").alias("size"))
    assignments = pairs.select(
        col("pivot").alias("bucket"),
        _block_id(ceil(col("size") / _PIVOT_TILE_ROWS)).alias("right_block"),
        posexplode(array("pivot", "node")).alias("is_right", "node"),
    )
    return assignments.distinct().withColumns(
        {
            "band": lit(0),
            "left_block": lit(-1),
            "is_right": col("is_right") == 1,
            "component": col("node"),
        }
    )


def with_blocks(members: DataFrame, side: int) -> DataFrame:
    """Assign members to blocks of about `side` rows, dropping buckets with no pairs left to compare.

    A pair needs no comparison if its members share a component or are both passive. A bucket's
    largest such group goes into its `inner_blocks`, which are numbered after the `outer_blocks` that
    hold the remaining members.
    """
    component = col("component")
    is_passive = col("is_passive")
    groups = when(is_passive, array(component, lit(None))).otherwise(array(component))
    bucket_groups = members.select("bucket", explode(groups).alias("group"))
    bucket_groups = bucket_groups.groupBy("bucket", "group").count()
    bucket_size = F.sum(when(isnotnull("group"), col("count")))
    buckets = bucket_groups.groupBy("bucket").agg(
        max_by("group", "count").alias("largest"),
        ceil(F.max("count") / side).alias("inner_blocks"),
        ceil((bucket_size - F.max("count")) / side).alias("outer_blocks"),
    )
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    in_largest_group = coalesce(component == col("largest"), is_passive)
    block = when(in_largest_group, num_outer + _block_id(num_inner)).otherwise(
        _block_id(num_outer)
    )
    pending_buckets = prepare_skew_join(buckets.filter(num_outer > 0), "open-buckets")
    return members.join(pending_buckets, "bucket").withColumn("block", block)


def build_block_pair_tiles(block_members: DataFrame) -> DataFrame:
    """Build tiles pairing each outer block from `with_blocks` with itself and every later block."""
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    block = col("block")

    def assign_to_tile(left: Column, right: Column, is_right: bool) -> Column:
        blocks = left.cast("long").alias("left_block"), right.cast("long").alias(
            "right_block"
        )
        return struct(*blocks, lit(is_right).alias("is_right"))

    block_offsets = index_range(when(block < num_outer, num_outer + num_inner - block))
    left_side = transform(
        block_offsets, lambda offset: assign_to_tile(block, block + offset, False)
    )
    right_side = transform(
        index_range(least(block + 1, num_outer)),
        lambda i: assign_to_tile(i, block, True),
    )
    assignments = inline(concat(left_side, right_side))
    return block_members.distinct().select(
        "bucket", "band", "node", "component", assignments
    )


def links(
    seats: DataFrame, signatures: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return enough edges (`a`, `b`) between components to connect each tile's near duplicates."""
    tile_signatures = _partition_by_tile(seats.join(signatures, "node"))
    candidates = map_rows(
        tile_signatures, partial(_screen_candidates, scheme), _SCREENED
    )
    return map_rows(
        _partition_by_tile(candidates.join(texts, "node")),
        partial(_verify_candidates, scheme),
        _LINK,
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _partition_by_tile(seats: DataFrame) -> DataFrame:
    return seats.repartition(*_TILE).sortWithinPartitions(*_TILE, "is_right")


def _extract_member_columns(batch: pa.RecordBatch, last_column: str) -> list[Iterable]:
    """Return the tile key, `is_right`, `node`, `component` and `last_column` as Python values."""
    tiles = zip(*(batch[name].to_numpy().tolist() for name in _TILE))
    names = ("is_right", "node", "component", last_column)
    return [
        tiles,
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names),
    ]


def _screen_candidates(
    scheme: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each tile's rows that have a candidate match; right-side rows list their candidates.

    A pair that matches in several bands is handled only in the first of them.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*_extract_member_columns(batch, "signature"))
    )
    for tile, group in groupby(rows, itemgetter(0)):
        _, band, left_block, right_block = tile
        _, is_right, nodes, components, signature_bytes = zip(*group)
        num_left = is_right.count(False)
        nodes = np.array(nodes)
        components = np.array(components)
        signatures = np.frombuffer(b"".join(signature_bytes), SIGNATURE_DTYPE).reshape(
            len(nodes), -1
        )

        hash_matches = signatures[num_left:, None] == signatures[None, :num_left]
        is_candidate = (
            hash_matches.sum(axis=2, dtype=np.uint16) >= scheme.least_agreement
        )
        is_candidate &= components[num_left:, None] != components[:num_left]
        if left_block == right_block:
            is_candidate &= nodes[num_left:, None] > nodes[:num_left]
        shared_bands = (
            hash_matches[is_candidate]
            .reshape(-1, scheme.bands, scheme.rows)
            .all(axis=2)
        )
        is_candidate[is_candidate.nonzero()] = ~shared_bands[:, :band].any(axis=1)

        for left in np.flatnonzero(is_candidate.any(axis=0)):
            yield *tile, False, nodes[left], components[left], []
        for right in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = nodes[:num_left][is_candidate[right]].tolist()
            yield *tile, True, nodes[num_left + right], components[
                num_left + right
            ], candidates


def _verify_candidates(
    scheme: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    """Yield component edges for unconnected candidate pairs whose full shingle sets are similar."""
    rows = (
        row
        for batch in rebatch_by_size(batches, BATCH_BYTES)
        for row in zip(
            *_extract_member_columns(batch, "partners"),
            scheme.shingle_sets(batch["text"]),
        )
    )
    for _, group in groupby(rows, itemgetter(0)):
        left_by_node, parents = defaultdict(list), {}
        for _, is_right, node, component, candidates, shingles in group:
            if not is_right:
                left_by_node[node].append((component, shingles))
            for candidate in candidates.tolist():
                for other_component, other_shingles in left_by_node[candidate]:
                    root = _find_root(parents, component)
                    other_root = _find_root(parents, other_component)
                    if root != other_root and scheme.are_similar(
                        shingles, other_shingles
                    ):
                        parents[root] = other_root
                        yield component, other_component


def _find_root(parents: dict[int, int], component: int) -> int:
    """Return the union-find root of `component`, applying path halving."""
    while component in parents:
        parent = parents[component]
        parents[component] = parents.get(parent, parent)
        component = parents[component]
    return component
