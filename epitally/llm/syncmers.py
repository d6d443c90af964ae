"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (`k` consecutive tokens) is an anchor if its first or last s-mer has the minimum hash of all
its s-mers. This depends only on the k-mer, so a passage has the same anchors regardless of its
position. About 2 / (k - s + 1) of all k-mers are anchors, and every passage of 2k - s - 1 tokens
contains at least one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from epitally.llm.expressions import index_range, let
from epitally.llm.frames import WORD, select_id_and_text, prepare_skew_join, stored

# The token pattern for scripts that are written without spaces.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Syncmers:
    k: int = 5
    s: int = 2
    token: str = WORD

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and below k")

    def anchors(self, text: Column) -> Column:
        """Return the text's anchors in order, as (`start`, `end`, `hash`) with token offsets.

        A text too short to contain an anchor becomes a single anchor. Null and blank texts have none.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.token), 0)
        return let(tokens, self._anchors_or_whole)

    def fingerprint(self, text: Column) -> Column:
        """Return the distinct 32-bit anchor hashes in order, as a space-separated hex string."""
        hashes = transform(
            self.anchors(text), lambda anchor: shiftrightunsigned(anchor["hash"], 32)
        )
        return array_join(
            transform(array_distinct(hashes), lambda value: F.hex(value)), " "
        )

    def _anchors_or_whole(self, tokens: Column) -> Column:
        def hash_smer(start: Column) -> Column:
            return xxhash64(*(tokens[start + offset] for offset in range(self.s)))

        def fall_back_to_full_text(anchors: Column) -> Column:
            fallback = array(_anchor_struct(lit(0), size(tokens), xxhash64(tokens)))
            return when((size(anchors) == 0) & (size(tokens) > 0), fallback).otherwise(
                anchors
            )

        smer_hashes = transform(index_range(size(tokens) - self.s + 1), hash_smer)
        return let(let(smer_hashes, self._closed), fall_back_to_full_text)

    def _closed(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def slice_hashes(start: Column) -> list[Column]:
            return [smer_hashes[start + offset] for offset in range(last_offset + 1)]

        def is_closed(start: Column) -> Column:
            hashes = slice_hashes(start)
            return least(hashes[0], hashes[-1]) == least(*hashes)

        starts = F.filter(index_range(size(smer_hashes) - last_offset), is_closed)
        return transform(
            starts, lambda i: _anchor_struct(i, i + self.k, xxhash64(*slice_hashes(i)))
        )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints. Two empty fingerprints score 1."""

    def split_hashes(encoded: Column) -> Column:
        return split(encoded, " ")

    def jaccard(pair: Column) -> Column:
        total_size = size(pair[0]) + size(pair[1])
        intersection_size = size(array_intersect(pair[0], pair[1]))
        return let(intersection_size, lambda count: count / (total_size - count))

    return let(array(split_hashes(fingerprint), split_hashes(other)), jaccard)


def with_fingerprints(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Add a `fingerprint` column computed from each row's full `text`, regardless of length.

    Rows are processed independently, so ids may be null or duplicated. Null or blank text yields an
    empty fingerprint. An existing `fingerprint` column is replaced; other columns are preserved.
    Empty input yields empty output.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint(col("text")))


def find_repeated_passages(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Find passages that also occur earlier in the corpus, as ordered by `doc_id` and position.

    Each anchor is matched only with its first occurrence, so a passage shared by many documents
    produces one row per repeat. Overlapping anchors with the same offset from their matches are
    merged into one row: tokens `start` to `end` (exclusive) of `doc_id` match `origin_id` starting at
    `origin_start`. Rows with a missing id or text are skipped, and duplicate rows count once.
    """
    docs_with_ids = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    anchors = docs_with_ids.select("doc_id", inline(scheme.anchors(col("text"))))
    anchors = stored(anchors, "anchors")
    position = struct("doc_id", "start")
    origins = anchors.groupBy("hash").agg(
        F.min(position).alias("origin"), F.count("*").alias("seen")
    )
    repeats = anchors.join(
        prepare_skew_join(origins.filter(col("seen") > 1), "anchor-origins"), "hash"
    )
    matches = repeats.filter(position != col("origin")).select(
        "doc_id",
        "start",
        "end",
        col("origin.doc_id").alias("origin_id"),
        (col("start") - col("origin.start")).alias("shift"),
    )

    alignment_cols = ["doc_id", "origin_id", "shift"]
    alignment_window = Window.partitionBy(*alignment_cols).orderBy("start")
    is_passage_start = col("start") > lag("end", default=-1).over(alignment_window)
    return (
        matches.distinct()
        .withColumn("opens", is_passage_start)
        .withColumn("passage", count_if("opens").over(alignment_window))
        .groupBy(*alignment_cols, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("origin_start", col("start") - col("shift"))
        .select("doc_id", "start", "end", "origin_id", "origin_start")
    )


def _anchor_struct(start: Column, end: Column, anchor_hash: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), anchor_hash.alias("hash"))
