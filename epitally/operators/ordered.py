"""Order-dependent calculations that stay parallel under key skew.

A window partitioned by key processes each key in a single task. This module splits each key's rows
into consecutive chunks instead: windows run within each chunk, and one summary row per chunk
carries the result forward.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    struct,
)

from epitally.schemas import SEND_ORDER
from epitally.storage import cached, checkpoint

# Chunk ID column. It must be non-decreasing in the sort order of each key's rows.
CHUNK_COL = "_chunk"
CHUNK_ROWS = 1 << 16

# Surrogate sort key for the full sort order: unique and increasing, but not consecutive.
SORT_POSITION_COL = "_place"


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = SEND_ORDER,
) -> DataFrame:
    """Return one row per key, with `columns` from the latest row by `order`.

    Using an aggregate allows partial aggregation before the shuffle and works on streams.
    """
    latest = max_by(struct(*columns), struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def sort_into_chunks(
    rows: DataFrame, order: Sequence[Column | str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Sort by `order`, which must list the keys first, and add `SORT_POSITION_COL` and `CHUNK_COL`.

    Chunks hold at most `chunk_rows` rows, even with a hot key or a burst of events. Sorting samples
    the data to choose range boundaries, so the checkpoint ensures that all downstream steps see the
    same partitioning.
    """
    with cached(rows):
        sorted_rows = checkpoint(
            rows.orderBy(*order).withColumn(
                SORT_POSITION_COL, monotonically_increasing_id()
            )
        )
    return sorted_rows.withColumn(
        CHUNK_COL, expr(f"{SORT_POSITION_COL} div {chunk_rows}")
    )


class Running(NamedTuple):
    """An associative aggregate of `value`, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before_row(self) -> "Running":
        """Return a copy that aggregates preceding rows only, giving null on a key's first row."""
        return self._replace(last_row=-1)


def running_sum(value: Column | str) -> Running:
    return Running(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> Running:
    return Running(value, F.min, least)


def running_max(value: Column | str) -> Running:
    return Running(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = (SORT_POSITION_COL,),
    **measures: Running,
) -> DataFrame:
    """Add a running aggregate column per measure, partitioned by `keys` and ordered by `order`.

    `rows` must have `CHUNK_COL` and no null keys. It is read twice, so it should be cheap to read.
    """
    chunk_keys = [*keys, CHUNK_COL]
    carry_cols = {name: f"_carried_{name}" for name in measures}

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_exprs = {}
    summary_exprs = []
    carry_exprs = {}
    total_exprs = {}
    for name, measure in measures.items():
        aggregate = measure.aggregate(measure.value)
        frame = chunk_window.rowsBetween(Window.unboundedPreceding, measure.last_row)
        partial_exprs[name] = aggregate.over(frame)
        summary_exprs.append(aggregate.alias(carry_cols[name]))
        carry_exprs[carry_cols[name]] = measure.aggregate(carry_cols[name]).over(
            prior_chunks_window
        )
        total_exprs[name] = measure.combine(col(carry_cols[name]), col(name))

    prefix_aggregates = (
        rows.groupBy(*chunk_keys)
        .agg(*summary_exprs)
        .withColumns(carry_exprs)
        .dropna(how="all", subset=list(carry_exprs))
    )
    return (
        rows.withColumns(partial_exprs)
        .join(prefix_aggregates, chunk_keys, "left")
        .withColumns(total_exprs)
        .drop(*carry_exprs)
    )
