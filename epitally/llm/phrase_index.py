"""A positional inverted index with phrase and proximity search.

The index is a Parquet table of postings (`segment`, `term`, `positions`). A segment is a
size-bounded batch of whole documents with consecutive word positions, so even the most frequent
term never produces a large row or group. The empty term's row lists the segment's `documents`.

Text is tokenized on ASCII whitespace, punctuation and control characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm.arrays import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedTexts,
    rebatch_with_ids,
    lengths_to_offsets,
    concat_ranges,
    tokenize,
)
from epitally.llm.frames import select_id_and_text

SEGMENT_BYTES = 4 << 20

# Composite key that uniquely identifies an indexed row, even when ids are null or duplicated.
DOCUMENT_KEY = ["segment", "document"]

_DOCUMENT_TYPE = pa.struct({"doc_id": pa.int64(), "n_words": pa.int64()})
_POSTING_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "positions": pa.list_(pa.int32()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*DOCUMENT_KEY, "doc_id", "phrase", "start", "end"], pa.int64())
)

# Parquet v2 delta-encodes the ascending positions, which keeps them compact.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
}
_CANDIDATES_PER_STEP = 1 << 19


class Phrases(NamedTuple):
    """Query phrases. Each row of `words` holds indices into `terms`, padded with -1."""

    terms: pa.Array
    words: np.ndarray


def tokenize_for_index(texts: pa.Array) -> TokenizedTexts:
    return tokenize(texts, WHITESPACE_AND_PUNCTUATION)


@dataclass(frozen=True)
class PhraseIndex:
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of `docs` and write the postings to a new directory, without a shuffle.

        Each row is a document, even if its id is null or duplicated. Null texts have no words, and
        long texts are not truncated. Other columns are ignored; empty input gives an empty index.
        """

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, batch in rebatch_with_ids(batches, segment_bytes):
                yield from _build_postings(segment_id, batch)

        postings = select_id_and_text(docs).mapInArrow(
            index_partition, from_arrow_schema(_POSTING_SCHEMA)
        )
        postings = postings.withColumn("term", col("term").cast("string"))
        postings.write.options(**_DELTA_ENCODING_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the `DOCUMENT_KEY`, `doc_id` and `n_words` of every indexed row."""
        exploded = self.postings.select(
            "segment", posexplode("documents").alias("document", "row")
        )
        return exploded.select("segment", col("document").cast("long"), "row.*")

    def search(self, phrases: Phrases, slop: int = 0) -> DataFrame:
        """Find in-order phrase matches within each document, with at most `slop` intervening words.

        Each row has the `DOCUMENT_KEY`, `doc_id`, the `phrase` index and the word offsets `start`
        and `end` (exclusive). Without slop, all occurrences are returned. With slop, the shortest
        match around each occurrence of the phrase's rarest word is returned. `phrases` is broadcast
        to every executor, so the caller must limit its size.
        """
        spark = self.postings.sparkSession
        terms = pa.concat_arrays(
            [pa.array([b""], pa.binary()), phrases.terms.cast(pa.binary())]
        )
        term_ids = np.arange(-1, len(phrases.terms))
        query_terms = spark.createDataFrame(
            pa.table({"term": terms, "number": term_ids})
        )
        query_terms = query_terms.withColumn("term", col("term").cast("string"))
        broadcast_phrases = spark.sparkContext.broadcast(phrases.words)

        def search_segment(postings: pa.Table) -> pa.Table:
            return _search_segment(
                postings.sort_by("number"), broadcast_phrases.value, len(term_ids), slop
            )

        query_postings = self.postings.join(broadcast(query_terms), "term").drop("term")
        return query_postings.groupBy("segment").applyInArrow(
            search_segment, from_arrow_schema(_MATCH_SCHEMA)
        )


def _build_postings(segment_id: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = tokenize_for_index(batch["text"])
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], words.lengths], type=_DOCUMENT_TYPE
    )
    doc_list = pa.ListArray.from_arrays([0, len(batch)], documents)
    yield pa.record_batch([[segment_id], [b""], [[]], doc_list], schema=_POSTING_SCHEMA)

    n_terms = len(words.vocabulary)
    sorted_keys = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
    offsets = lengths_to_offsets(np.bincount(words.ids, minlength=n_terms)).astype(
        np.int32
    )
    positions = pa.ListArray.from_arrays(offsets, sorted_keys.astype(np.int32))
    columns = [
        np.full(n_terms, segment_id),
        words.vocabulary,
        positions,
        pa.nulls(n_terms, doc_list.type),
    ]
    yield pa.record_batch(columns, schema=_POSTING_SCHEMA)


def _search_segment(
    postings: pa.Table, phrases: np.ndarray, n_terms: int, slop: int
) -> pa.Table:
    """Search one segment. `postings` holds its document list, then the query terms' postings."""
    documents = postings["documents"][0].values
    positions = postings["positions"].combine_chunks()[1:]
    term_counts = np.zeros(n_terms, np.int64)
    term_counts[postings["number"].to_numpy()[1:]] = (
        positions.value_lengths().to_numpy()
    )
    posting_lists = _PostingLists(term_counts, positions.flatten().to_numpy())

    phrase_lengths = (phrases >= 0).sum(axis=1)
    matches = [np.empty((3, 0), np.int64)]
    for length in np.unique(phrase_lengths):
        phrase_ids = np.flatnonzero(phrase_lengths == length)
        phrase_ids = phrase_ids[term_counts[phrases[phrase_ids, :length]].all(axis=1)]
        for phrase_index, start, end in posting_lists.locate(
            phrases[phrase_ids, :length], slop
        ):
            matches.append(np.stack((phrase_ids[phrase_index], start, end)))
    phrase_index, start, end = np.unique(np.concatenate(matches, axis=1), axis=1)

    doc_bounds = lengths_to_offsets(documents.field("n_words").to_numpy())
    doc_index = np.searchsorted(doc_bounds, start, side="right") - 1
    segment_ids = np.full(len(doc_index), postings["segment"][0].as_py())
    offsets = start - doc_bounds[doc_index], end - doc_bounds[doc_index]
    columns = [
        segment_ids,
        doc_index,
        documents.field("doc_id").take(doc_index),
        phrase_index,
        *offsets,
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA).filter(
        end <= doc_bounds[doc_index + 1]
    )


class _PostingLists:
    """All posting lists of a segment as one sorted array of (term, position) keys."""

    def __init__(self, counts: np.ndarray, positions: np.ndarray):
        self._counts = counts
        self._positions = positions
        self._first = lengths_to_offsets(counts)
        keys = (np.repeat(np.arange(len(counts)), counts) << 32) + positions
        self._keys = np.concatenate(([-1 << 62], keys, [1 << 62]))

    def locate(self, phrases: np.ndarray, slop: int) -> Iterator[Sequence[np.ndarray]]:
        """Yield the `phrases` row index, start and end of each match, in bounded batches."""
        by_rarity = np.argsort(self._counts[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        batch_ids = np.cumsum(self._counts[rarest_terms]) // _CANDIDATES_PER_STEP
        for batch_rows in np.split(
            np.arange(len(phrases)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            counts = self._counts[rarest_terms[batch_rows]]
            rows = np.repeat(batch_rows, counts)
            anchor_pos = self._positions[
                concat_ranges(self._first[rarest_terms[batch_rows]], counts)
            ].astype(np.int64)
            for rank in range(1, phrases.shape[1]):
                offset = by_rarity[rows, rank]
                expected_pos = anchor_pos + offset - by_rarity[rows, 0]
                within_slop = (
                    self._next(phrases[rows, offset], expected_pos - slop)
                    <= expected_pos + slop
                )
                rows = rows[within_slop]
                anchor_pos = anchor_pos[within_slop]
            start, end = self._tightest(
                phrases[rows], by_rarity[rows, 0], anchor_pos, slop
            )
            is_match = end - start <= phrases.shape[1] + slop
            yield rows[is_match], start[is_match], end[is_match]

    def _tightest(
        self,
        phrases: np.ndarray,
        anchor_index: np.ndarray,
        anchor_pos: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand from each anchor word to the shortest span with the phrase's words in order."""
        length = phrases.shape[1]
        first = anchor_pos
        last = anchor_pos
        max_span = length + slop
        for right, left in enumerate(reversed(range(length))):
            next_pos = np.minimum(
                self._next(phrases[:, right], last + 1), anchor_pos + max_span
            )
            prev_pos = np.maximum(
                self._previous(phrases[:, left], first), anchor_pos - max_span
            )
            last = np.where(right > anchor_index, next_pos, last)
            first = np.where(left < anchor_index, prev_pos, first)
        return first, last + 1

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a huge value if none."""
        base = term_ids.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions)] - base

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a value far below 0 if none."""
        base = term_ids.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions) - 1] - base
