"""Whole-array helpers for tasks that work on Arrow batches of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

WHITESPACE = b" \t\n\x0b\x0c\r"
WHITESPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

_LOWER_CASE = bytes(range(256)).lower()
_ROW_BYTES = 16


class TokenizedTexts(NamedTuple):
    """The words of several texts end to end. Text `i` holds `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )


def tokenize(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lower-case A-Z and cut at ASCII `separators`, which include the space. Null has no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    joined = b" ".join([b"", *encoded.to_numpy(zero_copy_only=False), b""])
    is_word_byte = bytes(code not in separators for code in range(256))
    inside = np.frombuffer(joined.translate(is_word_byte), np.bool_)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = to_binary_array(
        joined.translate(_LOWER_CASE, separators), lengths_to_offsets(ends - starts)
    )
    coded = words.dictionary_encode()
    text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return TokenizedTexts(
        coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end with the row that brings their `text` to `text_bytes`."""
    held, room = [], text_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(sizes + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(len(batch), int(np.searchsorted(offsets, offsets[start] + room)))
            held.append(batch.slice(start, stop - start))
            room -= offsets[stop] - offsets[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], text_bytes
    if held:
        yield pa.concat_batches(held)


def rebatch_with_ids(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """`pieces` of a task's rows, with numbers that no other task of its stage uses."""
    return enumerate(
        rebatch_by_size(batches, text_bytes), TaskContext.get().partitionId() << 32
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """`data` cut at the element positions `offsets`, without a copy."""
    byte_offsets = offsets.astype(np.int64) * memoryview(data).itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The reverse of `binary_cells`."""
    return np.frombuffer(b"".join(cells.to_numpy(zero_copy_only=False)), dtype)


def combine_hashes(earlier: np.ndarray, later: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of ordered pairs of 64-bit values."""
    # The multipliers are the golden ratio and the first mixing constant of SplitMix64.
    mixed = earlier * np.uint64(0x9E3779B97F4A7C15) + later
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed
