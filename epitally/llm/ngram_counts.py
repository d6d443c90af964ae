"""Compute corpus-wide n-gram counts and map them back to each occurrence.

The corpus is split into segments of whole documents. A segment sends each of its distinct n-grams
once, with its local count, to the shard that owns that range of 64-bit hashes. The shard sums the
counts and responds in request order, so responses need no keys. Each request from a segment to a
shard is a single row of packed arrays: about ten bytes per n-gram are shuffled in total, and even
the most frequent n-gram contributes at most one entry per segment, which limits skew.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays
from epitally.llm.frames import select_id_and_text
from epitally.storage import checkpoint

SEGMENT_BYTES = 3 << 20
SHARD_TOKENS = 1 << 20

# Words never contain a space, so no word can be mistaken for either marker.
_START_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" start"))
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" end"))

# Counts are stored in one byte. This value means the actual count is in a second, wider array.
_OVERFLOW_MARKER = 255

_SEGMENT_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "trains": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int64()),
        "tokens": pa.int64(),
        "train_tokens": pa.int64(),
        "train_documents": pa.int64(),
        "vocabulary": pa.binary(),
        "token_ids": pa.binary(),
    }
)
_COUNT_FIELDS = {
    "segment": pa.int64(),
    "shard": pa.int64(),
    "small": pa.binary(),
    "large": pa.binary(),
}
_REQUEST_SCHEMA = pa.schema({**_COUNT_FIELDS, "keys": pa.binary()})
_RESPONSE_SCHEMA = pa.schema({**_COUNT_FIELDS, "distinct": pa.int64()})


class TrainingTotals(NamedTuple):
    """Document and token counts for the training set, including one end token per document."""

    documents: int
    tokens: int
    distinct_tokens: int


class Segment(NamedTuple):
    """A batch of documents with their training flags and concatenated token hashes."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.lengths)[:-1]

    def previous(self, values: np.ndarray, fill_value: int | np.uint64) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, padding each document's start."""
        if order == 1:
            return self.tokens
        return arrays.combine_hashes(
            self.previous(self.ngrams(order - 1), _START_TOKEN_HASH), self.tokens
        )


@dataclass(frozen=True)
class CountedCorpus:
    segments: DataFrame
    answers: DataFrame
    order: int
    totals: TrainingTotals

    def map_segments(
        self, func: Callable[[Segment, np.ndarray], list], schema: pa.Schema
    ) -> DataFrame:
        """Apply `func(segment, counts)` to each segment and return its columns as a DataFrame.

        `counts[n - 1, t]` is the training set count of the n-gram ending at token `t`.
        """
        orders = range(1, self.order + 1)

        def process_segment(segment_rows: pa.Table, responses: pa.Table) -> pa.Table:
            segment = _unpack_segment(segment_rows)
            counts = []
            for order in orders:
                order_responses = responses.filter(pc.field("order") == order).sort_by(
                    "shard"
                )
                _, inverse = np.unique(segment.ngrams(order), return_inverse=True)
                counts.append(_unpack_counts(order_responses)[inverse])
            return pa.table(func(segment, np.stack(counts)), schema=schema)

        cogrouped = self.segments.groupBy("segment").cogroup(
            self.answers.groupBy("segment")
        )
        return cogrouped.applyInArrow(process_segment, from_arrow_schema(schema))


def count_ngrams(
    docs: DataFrame,
    is_train: Column,
    order: int,
    segment_bytes: int = SEGMENT_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> CountedCorpus:
    """Count n-grams up to `order` in rows where `is_train` is true, for lookup from all rows."""
    texts = select_id_and_text(docs, coalesce(is_train, lit(False)).alias("trains"))
    pack = partial(_pack_segments, segment_bytes)
    segments = checkpoint(texts.mapInArrow(pack, from_arrow_schema(_SEGMENT_SCHEMA)))
    sums = segments.agg(
        *map(F.sum, ("tokens", "train_tokens", "train_documents"))
    ).first()
    total_tokens, train_tokens, train_documents = (total or 0 for total in sums)
    shards = max(
        total_tokens // shard_tokens, docs.sparkSession.sparkContext.defaultParallelism
    )

    def compute_responses(order: int) -> DataFrame:
        requests = segments.mapInArrow(
            partial(_build_count_requests, order, shards),
            from_arrow_schema(_REQUEST_SCHEMA),
        )
        order_responses = requests.groupBy("shard").applyInArrow(
            _resolve_count_requests, from_arrow_schema(_RESPONSE_SCHEMA)
        )
        return checkpoint_and_free_shuffles(order_responses).withColumn(
            "order", lit(order)
        )

    responses = compute_responses(1)
    distinct_tokens = responses.agg(F.sum("distinct")).first()[0] or 0
    for higher_order in range(2, order + 1):
        responses = responses.unionByName(compute_responses(higher_order))
    totals = TrainingTotals(train_documents, train_tokens, distinct_tokens)
    return CountedCorpus(segments, responses, order, totals)


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and immediately delete its shuffle files to free disk space."""
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _pack_segments(
    text_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_id, batch in arrays.rebatch_with_ids(batches, text_bytes):
        words = arrays.tokenize(batch["text"], arrays.WHITESPACE)
        # Give frequent words small ids, which compress well once split into byte planes.
        by_frequency = np.argsort(-np.bincount(words.ids))
        ranks = np.argsort(by_frequency).astype(np.uint32) + 1
        token_ids = np.insert(ranks[words.ids], words.bounds[1:], 0)
        is_train = batch["trains"].to_numpy(zero_copy_only=False)
        lengths = words.lengths + 1
        row = {
            "segment": segment_id,
            "doc_ids": batch["doc_id"].to_pylist(),
            "trains": is_train,
            "lengths": lengths,
            "tokens": len(token_ids),
            "train_tokens": lengths[is_train].sum(),
            "train_documents": is_train.sum(),
            "vocabulary": np.insert(
                words.vocabulary_hashes()[by_frequency], 0, _END_TOKEN_HASH
            ).tobytes(),
            "token_ids": zstandard.compress(
                token_ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
            ),
        }
        yield pa.RecordBatch.from_pylist([row], _SEGMENT_SCHEMA)


def _unpack_segment(row: pa.RecordBatch | pa.Table) -> Segment:
    byte_planes = np.frombuffer(
        zstandard.decompress(row["token_ids"][0].as_py()), np.uint8
    )
    token_ids = np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), np.uint32)
    return Segment(
        row["doc_ids"][0].values,
        row["trains"][0].values.to_numpy(zero_copy_only=False),
        row["lengths"][0].values.to_numpy(),
        arrays.from_binary_array(row["vocabulary"], np.uint64)[token_ids],
    )


def _build_count_requests(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        segment = _unpack_segment(row)
        keys, inverse = np.unique(segment.ngrams(order), return_inverse=True)
        counts = np.bincount(
            inverse[np.repeat(segment.trains, segment.lengths)], minlength=len(keys)
        )
        shard_ids = ((keys >> np.uint64(33)).astype(np.int64) * shards) >> 31
        offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
        segment_ids = np.full(len(offsets) - 1, row["segment"][0].as_py())
        packed_columns = *_pack_counts(counts, offsets), arrays.to_binary_array(
            keys, offsets
        )
        yield pa.record_batch(
            [segment_ids, shard_ids[offsets[:-1]], *packed_columns],
            schema=_REQUEST_SCHEMA,
        )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Sum counts across one shard's requests and return one response per request.

    The first response also carries the shard's number of distinct training n-grams.
    """
    _, inverse = np.unique(
        arrays.from_binary_array(questions["keys"], np.uint64), return_inverse=True
    )
    totals = np.bincount(inverse, _unpack_counts(questions)).astype(np.int64)
    offsets = arrays.lengths_to_offsets(pc.binary_length(questions["small"]).to_numpy())
    distinct_counts = np.zeros(len(questions), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    packed_columns = _pack_counts(totals[inverse], offsets)
    return pa.table(
        [questions["segment"], questions["shard"], *packed_columns, distinct_counts],
        schema=_RESPONSE_SCHEMA,
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return (
        arrays.to_binary_array(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        arrays.to_binary_array(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    )


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = arrays.from_binary_array(table["small"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = arrays.from_binary_array(
        table["large"], np.int64
    )
    return counts
