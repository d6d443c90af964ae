"""Detect benchmark contamination in training documents using a positional index."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from epitally.llm.arrays import concat_ranges
from epitally.llm.frames import stored, exclude_ids
from epitally.llm.phrase_index import (
    DOCUMENT_KEY,
    PhraseIndex,
    Phrases,
    tokenize_for_index,
)
from epitally.storage import work_folder

WINDOW_WORDS = 10
BLOCK_CHARACTERS = 2 << 20


def find_benchmark_matches(
    index: PhraseIndex,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Find every indexed occurrence of `window_words` consecutive words from a benchmark item.

    `items` has `item_id` and `text`. A shorter item forms a single window, and an item with no
    words matches nothing. A match may contain up to `slop` intervening words. Each output row has
    the index's `DOCUMENT_KEY`, `doc_id`, the word offsets `start` and `end` (exclusive), `item_id`
    as a string, and `item_start`, the offset of the window's first occurrence in the item.

    Items are searched in blocks of about `block_characters` characters to bound the broadcast size.
    """
    blocks = _iter_item_blocks(items, block_characters)
    block_matches = [
        stored(_search_block(index, block, window_words, slop), "matches")
        for block in blocks
    ]
    return reduce(DataFrame.unionByName, block_matches)


def summarize_contamination(index: PhraseIndex, matches: DataFrame) -> DataFrame:
    """Return one row per indexed document: `doc_id`, `n_words`, `n_hit` and sorted `item_ids`.

    `n_hit` is the number of words covered by at least one match. Item ids are deduplicated. An item
    with a null id counts towards `n_hit` but is not listed.
    """
    spans = matches.groupBy(*DOCUMENT_KEY, "start", "end").agg(
        collect_set("item_id").alias("item_ids")
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    hits = (
        spans.withColumn("fresh", newly_covered)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("fresh").alias("n_hit"), item_ids.alias("item_ids"))
    )
    return (
        index.documents()
        .join(hits, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows of `docs` that match any window of a benchmark item, preserving all columns.

    Rows are keyed by a hash of both id and text, so ids may be null or duplicated.
    """
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"), struct("*").alias("row")
    )
    index_dir = work_folder(docs.sparkSession, "phrase-index")
    index = PhraseIndex.build(keyed_docs.select("doc_id", "row.text"), index_dir)
    matches = find_benchmark_matches(index, items, window_words, slop)
    return exclude_ids(keyed_docs, matches.select("doc_id").distinct()).select("row.*")


def _iter_item_blocks(items: DataFrame, block_characters: int) -> Iterator[list[Row]]:
    """Yield deduplicated items in blocks. Always yields at least one block, which may be empty."""
    non_empty_items = items.select(col("item_id").cast("string"), "text").filter(
        length("text") > 0
    )
    block, char_count = [], 0
    for item in stored(non_empty_items.distinct(), "items").toLocalIterator():
        if char_count >= block_characters:
            yield block
            block, char_count = [], 0
        block.append(item)
        char_count += len(item.text) + len(item.item_id or "")
    yield block


def _search_block(
    index: PhraseIndex, block: list[Row], window_words: int, slop: int
) -> DataFrame:
    words = tokenize_for_index(pa.array([item.text for item in block], pa.string()))
    window_counts = np.maximum(words.lengths - window_words + 1, words.lengths > 0)
    item_idx = np.repeat(np.arange(len(block)), window_counts)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    spans = starts[:, None] + np.arange(window_words)
    windows = np.where(
        spans < words.bounds[item_idx + 1, None], words.ids.take(spans, mode="clip"), -1
    )
    unique_windows, phrase_ids = np.unique(windows, axis=0, return_inverse=True)

    item_ids = pa.array([row.item_id for row in block], pa.string()).take(item_idx)
    occurrences = pa.table(
        {
            "phrase": phrase_ids,
            "item_id": item_ids,
            "at": starts - words.bounds[item_idx],
        }
    )
    first_occurrences = (
        index.postings.sparkSession.createDataFrame(occurrences)
        .groupBy("phrase", "item_id")
        .agg(F.min("at").alias("item_start"))
    )
    matches = index.search(Phrases(words.vocabulary, unique_windows), slop)
    return matches.join(broadcast(first_occurrences), "phrase").drop("phrase")
