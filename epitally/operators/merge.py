"""Upsert a batch into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    encode,
    isnull,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the given columns is null."""
    any_null = lit(False)
    for name in columns:
        any_null = any_null | isnull(name)
    return any_null


def is_too_long(key: Column, key_length: int | None) -> Column:
    """Return whether `key` exceeds the database column length, measured in UTF-16 code units.

    Some databases count a supplementary Unicode character as two characters.
    """
    if key_length is None:
        return lit(False)
    return octet_length(encode(key, "UTF-16BE")) > 2 * key_length


def require_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `df` with a check that fails the job when a null key is read.

    The check is not a filter because Catalyst could push it ahead of one that removes null keys.
    """
    return df.withColumns(
        {key: coalesce(key, raise_error(f"null key in column {key}")) for key in keys}
    )


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `batch` into `target`, replacing whole rows by key, and add an `action` column.

    The action is inserted, replaced, same (the batch row equals the target row) or untouched.
    """
    values = struct(*(name for name in target.columns if name not in keys))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old.eqNullSafe(new), "same")
        .otherwise("replaced")
    )
    return (
        target.select(*keys, values.alias("old"))
        .join(
            require_non_null_keys(batch, keys).select(*keys, values.alias("new")),
            list(keys),
            "full",
        )
        .select(*keys, coalesce(new, old).alias("kept"), action.alias("action"))
        .select(*keys, "kept.*", "action")
    )
