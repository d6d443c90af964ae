"""Supply ledger: signed totals per item across five categories, and the resulting stock level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when, window

from epitally.functions.dates import SECONDS_PER_DAY, epoch_period_index
from epitally.functions.measures import fingerprint, sum_where, sum_columns
from epitally.operators.ordered import CHUNK_COL, running_sum, with_running_aggregates
from epitally.schemas import CATEGORIES, LEDGER_TOTALS, Category
from epitally.storage import checkpoint


def is_category(*categories: Category) -> Column:
    return col("category").isin([category.label for category in categories])


def is_inflow(categories: Sequence[Category] = CATEGORIES) -> Column:
    return is_category(*(category for category in categories if category.sign > 0))


def stock_change(categories: Sequence[Category] = CATEGORIES) -> Column:
    """Return a movement's signed stock change. Both demand and consumption reduce stock."""
    count = col("count").cast("long")
    return when(is_inflow(categories), count).otherwise(-count)


def flow_aggregates() -> list[Column]:
    """Return the `inflow` and `outflow` aggregate expressions. Neither is negated."""
    return [
        sum_where(is_inflow(), "count").alias("inflow"),
        sum_where(~is_inflow(), "count").alias("outflow"),
    ]


def with_ledger_columns(
    movements: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Add the signed amount as `stock` and in its category's column, with 0 in the others."""
    entries = movements.withColumn("stock", stock_change(categories))
    return entries.withColumns(
        {c.column: when(is_category(c), col("stock")).otherwise(0) for c in categories}
    )


def totals(
    movements: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Compute ledger totals per item (running totals on a stream). Stock can be negative."""
    columns = [*(category.column for category in categories), "stock"]
    return (
        with_ledger_columns(movements, categories)
        .groupBy("name")
        .agg(*sum_columns(columns))
    )


def deduplicate_movements(movements: DataFrame) -> DataFrame:
    """Deduplicate movements by timestamp and payload, counting occurrences in `copies`."""
    dedup_keys = "timestamp", fingerprint("value").alias("fingerprint")
    return movements.groupBy(*dedup_keys, "name", "category", "count").agg(
        F.count("*").alias("copies")
    )


def compute_deduplicated_totals(deduplicated: DataFrame, is_new: Column) -> DataFrame:
    """Compute `totals` from `deduplicate_movements` output, applying each row once if `is_new`.

    `movements` counts the applied movements and `retries` counts the duplicate messages.
    """
    applied_flag = is_new.cast("int")
    return (
        with_ledger_columns(
            deduplicated.withColumn("count", col("count") * applied_flag)
        )
        .groupBy("name")
        .agg(
            *sum_columns(LEDGER_TOTALS),
            F.sum(applied_flag).alias("movements"),
            F.sum(col("copies") - applied_flag).alias("retries"),
        )
    )


def apply_movements(ledger: DataFrame, movements: DataFrame) -> DataFrame:
    """Apply `movements` to `ledger` and count the movements per item.

    Stock is carried forward, not recomputed from the other totals, to preserve manual recounts.
    """
    entries = with_ledger_columns(movements).select(
        "name", *LEDGER_TOTALS, lit(1).alias("movements")
    )
    opening_balances = ledger.select("name", *LEDGER_TOTALS, lit(0).alias("movements"))
    return (
        opening_balances.unionByName(entries)
        .groupBy("name")
        .agg(*sum_columns([*LEDGER_TOTALS, "movements"]))
    )


def build_change_log(movements: DataFrame, interval_seconds: int = 5) -> DataFrame:
    """Return each item's running totals at the end of every interval in which it had movements.

    Movements are pre-aggregated per interval to bound the size of an item's weekly chunk.
    """
    start = timestamp_seconds(
        epoch_period_index("timestamp", interval_seconds) * interval_seconds
    )
    intervals = (
        with_ledger_columns(movements)
        .groupBy("name", start.alias("interval_start"))
        .agg(F.count("*").alias("movements"), *sum_columns(LEDGER_TOTALS))
        .withColumn(
            CHUNK_COL, epoch_period_index("interval_start", 7 * SECONDS_PER_DAY)
        )
    )
    running_totals = {name: running_sum(name) for name in LEDGER_TOTALS}
    return with_running_aggregates(
        checkpoint(intervals), ["name"], ["interval_start"], **running_totals
    ).drop(CHUNK_COL)


def sliding_flows(
    movements: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Compute each item's movement count, inflow and outflow over UTC-aligned sliding windows."""
    return (
        movements.groupBy("name", window("timestamp", window_duration, slide_duration))
        .agg(F.count("*").alias("movements"), *flow_aggregates())
        .withColumn("window_start", col("window.start"))
        .select("name", "window_start", "movements", "inflow", "outflow")
    )
