"""Near-duplicate detection with MinHash locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first. The rest share a bucket when a band
of their signatures matches. Every pair in a bucket is resolved without enumerating all pairs:

1. Each member is compared with the bucket's pivot, its smallest id. This connects even a very large
   group of near duplicates in linear time.
2. Only pairs from different components remain. Members outside a bucket's largest component are
   compared with all members, in tiles of bounded size.
3. Boilerplate creates large buckets of documents that are similar but not duplicates. These are
   first re-bucketed by their rarest shingles, which splits them up without losing any edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    struct,
    substring,
    xxhash64,
)

from epitally.llm import stars, tiles
from epitally.llm.arrays import rebatch_by_size
from epitally.llm.frames import (
    select_id_and_text,
    prepare_skew_join,
    map_rows,
    stored,
    filter_by_ids,
    exclude_ids,
)
from epitally.llm.minhash import BATCH_BYTES, SIGNATURE_DTYPE, MinHash
from epitally.operators.joins import broadcast_if_small

TILE_SIZE = 256

_LARGE_BUCKET_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-9

_SKETCH_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
    }
)


def near_duplicate_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in a connected component of near duplicates, and that document
    is kept. The full text is tokenized on ASCII whitespace, with A-Z lowercased.

    Null or blank texts have no shingles and never match. Rows with a null id never match either:
    they get a null component and are kept. Rows that share an id are treated as one document, which
    can match on any of their texts. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(docs)
    sketches = stored(
        map_rows(texts, partial(_compute_sketches, scheme), _SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.filter(col("node").isNotNull() & (col("n_shingles") > 0))

    exact_groups = valid_sketches.groupBy("digest").agg(
        F.min("node").alias("a"), count("*").alias("rows")
    )
    exact_groups = prepare_skew_join(
        exact_groups.filter(col("rows") > 1).drop("rows"), "same-sets"
    )
    with_group = valid_sketches.join(exact_groups, "digest", "left")
    exact_edges = with_group.filter(col("a") != col("node")).select(
        "a", col("node").alias("b")
    )
    representatives = with_group.filter(col("a").isNull() | (col("a") == col("node")))

    near_edges = _find_near_duplicate_edges(
        representatives.select("node", "signature"), texts, scheme, tile_side
    )
    clustered = _with_component(
        sketches, stars.find_connected_components(near_edges.unionByName(exact_edges))
    )
    return clustered.select(
        col("node").alias("doc_id"),
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, plus all rows with a null id.

    If several rows share a kept id, the one whose text sorts last is retained.
    """
    groups = near_duplicate_groups(docs, scheme).filter(col("doc_id").isNotNull())
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = stored(
        id_counts.filter(~col("kept") | (col("count") > 1)), "surplus"
    )
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids.filter("kept"))
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated.select("row.*"))


def _find_near_duplicate_edges(
    signatures: DataFrame, texts: DataFrame, scheme: MinHash, tile_side: int
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all near duplicates that share an LSH bucket."""
    members = stored(_build_lsh_buckets(signatures, scheme), "bucket-members")
    candidate_nodes = prepare_skew_join(members.select("node").distinct(), "bucketed")
    signatures = stored(
        signatures.join(candidate_nodes, "node", "left_semi").distinct(), "signatures"
    )
    texts = texts.withColumnRenamed("doc_id", "node")
    texts = stored(
        texts.join(candidate_nodes, "node", "left_semi").distinct(), "bucketed-texts"
    )
    find_edges = partial(tiles.links, signatures=signatures, texts=texts, scheme=scheme)

    components = stars.find_connected_components(
        find_edges(tiles.build_pivot_tiles(members))
    )
    remaining = members.filter((col("node") != col("pivot")) & (col("size") > 2))
    remaining = _with_component(
        remaining.withColumn("is_passive", lit(False)), components
    )
    block_members = tiles.with_blocks(remaining, tile_side)
    is_large_bucket = col("outer_blocks") > _LARGE_BUCKET_BLOCKS

    tile_members = tiles.build_block_pair_tiles(block_members.filter(~is_large_bucket))
    if not block_members.filter(is_large_bucket).isEmpty():
        large_bucket_texts = texts.join(
            block_members.filter(is_large_bucket), "node", "left_semi"
        )
        rebucketed = _with_component(
            _build_prefix_filter_buckets(large_bucket_texts, scheme), components
        )
        tile_members = tile_members.unionByName(
            tiles.build_block_pair_tiles(tiles.with_blocks(rebucketed, tile_side))
        )
    return components.toDF("a", "b").unionByName(find_edges(tile_members))


def _build_lsh_buckets(signatures: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each `node` of every multi-member `bucket`, with its `band`, `size` and `pivot`."""
    band_bytes = scheme.rows * SIGNATURE_DTYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(scheme.bands)
    ]
    banded = signatures.select(
        "node", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    # Multi-member buckets can outnumber the documents, so skip the broadcast size check.
    return banded.join(stored(buckets.filter(col("size") > 1), "buckets"), "bucket")


def _build_prefix_filter_buckets(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Bucket `texts` so each near-duplicate pair shares a bucket where at least one is not passive.

    Uses prefix filtering (Xiao et al., 2008). Each set's shingles are ranked from most to least
    frequent. Two sets with Jaccard similarity of at least t share at least t of the larger set and
    2t / (1 + t) of the smaller, so their rarest shared shingle has at least that relative rank in
    each. Shingles that occur in the same documents share a bucket.
    """

    def compute_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            shingle_arrays = [
                shingles.view(np.int64)
                for shingles in scheme.shingle_sets(batch["text"])
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_arrays})

    shingle_sets = stored(
        texts.mapInArrow(compute_shingle_sets, "node long, shingles array<long>"),
        "shingle-sets",
    )
    set_columns = {"set": xxhash64("shingles"), "size": size("shingles")}
    exploded = shingle_sets.withColumns(set_columns).select(
        "node", *set_columns, explode("shingles").alias("shingle")
    )
    doc_frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node", "set")).alias("bucket")
    )
    shared_shingles = exploded.join(
        prepare_skew_join(doc_frequencies.filter(col("holders") > 1), "shingles"),
        "shingle",
    )

    frequency_window = Window.partitionBy("node", "set").orderBy(
        desc("holders"), "bucket", "shingle"
    )
    relative_rank = row_number().over(frequency_window) / col("size")
    threshold = scheme.threshold
    members = (
        shared_shingles.withColumn("lateness", relative_rank + _ROUNDING_TOLERANCE)
        .filter(col("lateness") >= threshold)
        .groupBy("node", "bucket")
        .agg((F.max("lateness") < 2 * threshold / (1 + threshold)).alias("is_passive"))
    )
    return stored(members.withColumn("band", lit(0)), "rare-members")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _compute_sketches(
    scheme: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches, BATCH_BYTES):
        for node, shingles in zip(
            batch["doc_id"].to_pylist(), scheme.shingle_sets(batch["text"])
        ):
            yield node, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), scheme.signature(shingles)
