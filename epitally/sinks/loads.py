"""Idempotent batch loads into keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from epitally.operators.joins import broadcast_if_small
from epitally.operators.merge import merge_rows
from epitally.schemas import SEND_ORDER
from epitally.sinks.table import KeyedTable
from epitally.storage import checkpoint


def merge_into(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
    """Upsert the new and changed rows of `batch_df`, and return every row with its `action`."""
    merged_df = checkpoint(merge_rows(table.read(), batch_df, table.keys))
    table.upsert(merged_df.filter(col("action").isin("inserted", "replaced")))
    return merged_df


def upsert_if_newer(
    table: KeyedTable, batch_df: DataFrame, order: Sequence[str] = SEND_ORDER
) -> None:
    """Upsert rows that have a new key or are newer than the stored row according to `order`.

    Batches may be loaded out of order. The table must include the `order` columns.
    """
    stored_df = table.read().select(*table.keys, struct(*order).alias("stored_at"))
    is_newer = isnull("stored_at") | (struct(*order) > col("stored_at"))
    table.upsert(batch_df.join(stored_df, table.keys, "left").filter(is_newer))


def replace_groups(
    table: KeyedTable, batch_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Overwrite each group present in `batch_df`, and return the distinct `by` values."""
    batch_df = checkpoint(batch_df)
    group_keys_df = broadcast_if_small(batch_df.select(*by).distinct())
    table.upsert(batch_df, replacing=table.read(matching=group_keys_df))
    return group_keys_df
