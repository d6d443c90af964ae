"""DataFrame steps that several corpus operators share."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.operators.joins import broadcast_if_small
from epitally.operators.ordered import (
    running_sum,
    sort_into_chunks,
    with_running_aggregates,
)
from epitally.storage import work_folder, write_and_read_back

WORD = r"[^\x20\x09-\x0D]+"

_DOUBLE_BITS = 53
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20


def select_id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """The two columns that operators read, so that no other column's name can get in their way."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text, *more)


def deterministic_uniform(*identity: Column | str) -> Column:
    """A number in (0, 1] that depends only on `identity`, so that retries and reruns agree."""
    bits = shiftrightunsigned(xxhash64(*identity), 64 - _DOUBLE_BITS)
    return (bits + 1) / float(1 << _DOUBLE_BITS)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """`rows` computed once into a Parquet table in the cluster's shared folder."""
    return write_and_read_back(rows, work_folder(rows.sparkSession, label))


def prepare_skew_join(rows: DataFrame, label: str) -> DataFrame:
    """Prepare an aggregate for being joined back to rows among which one key may dominate.

    It is broadcast if it measures small. Otherwise adaptive execution splits the hot key's rows
    over many tasks, which it does only when both sides are plain tables; hence the write.
    """
    return broadcast_if_small(stored(rows, label))


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `number`, from 0 along `order` within `keys`, however many rows share them.

    Even rows that tie in every column are spread over tasks.
    """
    told_apart = rows.withColumn("number", monotonically_increasing_id())
    chunked = sort_into_chunks(told_apart, [*keys, *order, "number"])
    counted = with_running_aggregates(chunked, keys, number=running_sum(lit(1)))
    return counted.select(*rows.columns, (col("number") - 1).alias("number"))


def map_rows(
    frame: DataFrame,
    make_rows: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """`mapInArrow` for a function that takes a task's batches and yields its results as tuples."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in make_rows(batches):
            rows.append(row)
            size += sum(len(value) for value in row if isinstance(value, bytes))
            if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return frame.mapInArrow(task, from_arrow_schema(schema))


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose `doc_id` is not in `ids`. Null is an id like any other."""
    return _join_on_doc_id(docs, ids, "left_anti")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose `doc_id` is in `ids`. Null is an id like any other."""
    return _join_on_doc_id(docs, ids, "left_semi")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    listed = prepare_skew_join(ids.select("doc_id"), "ids")
    return docs.join(listed, docs["doc_id"].eqNullSafe(listed["doc_id"]), how)


def bounded_sample(rows: DataFrame, size: Column, max_bytes: int) -> list[Row]:
    """Distinct rows, chosen by a hash of their content, whose `size` sums to `max_bytes` at most.

    Small models are fitted on such a sample. All rows are returned if they fit, and the choice
    does not depend on how the table is partitioned.
    """
    row_bytes = coalesce(size, lit(0)) + 8 * len(rows.columns)
    sized = rows.select(struct("*").alias("row"), row_bytes.alias("bytes"))
    sized = sized.where(col("bytes") <= max_bytes)
    total = sized.agg(F.sum("bytes")).first()[0]
    if not total:
        return []
    drawn = sized.where(deterministic_uniform("row") <= max_bytes / total).distinct()
    sample, room = [], max_bytes
    in_order = drawn.repartition(1).sortWithinPartitions(deterministic_uniform("row"))
    for row, used in in_order.toLocalIterator():
        if used <= room:
            sample.append(row)
            room -= used
    return sample
