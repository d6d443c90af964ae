"""Stock balance and consumption reports over named movements. Days and weeks are in UTC.

Each report first aggregates by item or by item and period, so high-volume items do not skew later
stages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from epitally.functions.dates import date_range, utc_date, week_start
from epitally.functions.measures import (
    clip_non_negative,
    safe_divide,
    sum_where,
    sum_columns,
)
from epitally.functions.names import normalize_name, extract_unit
from epitally.operators.ledger import (
    flow_aggregates,
    is_category,
    is_inflow,
    with_ledger_columns,
    stock_change,
)
from epitally.operators.ordered import (
    running_sum,
    sort_into_chunks,
    with_running_aggregates,
)
from epitally.schemas import CONSUMED
from epitally.storage import checkpoint


def compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Compute each item's daily balances from its first movement to the last day of the log."""
    daily_totals = checkpoint(
        movements.groupBy("name", utc_date("timestamp").alias("day")).agg(
            *flow_aggregates()
        )
    )
    item_window = Window.partitionBy("name").orderBy("day")
    net_flow = col("inflow") - col("outflow")
    is_movement_day = col("stock_date") == col("day")
    return (
        daily_totals.withColumn("closing", F.sum(net_flow).over(item_window))
        .withColumn("idle_through", date_sub(lead("day").over(item_window), 1))
        .withColumn("idle_through", coalesce("idle_through", _last_day(daily_totals)))
        .withColumn("stock_date", explode(date_range("day", "idle_through")))
        .withColumns(
            {
                c: when(is_movement_day, col(c)).otherwise(0)
                for c in ("inflow", "outflow")
            }
        )
        .withColumn("opening", col("closing") - net_flow)
        .select("name", "stock_date", "opening", "inflow", "outflow", "closing")
    )


def compute_days_of_cover(movements: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Estimate each item's days of cover from consumption over the log's last `lookback_days`."""
    daily_totals = checkpoint(
        movements.groupBy("name", utc_date("timestamp").alias("day")).agg(
            F.sum(stock_change()).alias("stock"),
            sum_where(is_category(CONSUMED), "count").alias("used"),
        )
    )
    used_col = f"used_{lookback_days}d"
    return (
        daily_totals.withColumn(
            "recent", datediff(_last_day(daily_totals), "day") < lookback_days
        )
        .groupBy("name")
        .agg(
            F.sum("stock").alias("stock"),
            sum_where(col("recent"), "used").alias(used_col),
        )
        .withColumn(
            "days_of_cover",
            safe_divide(lookback_days * clip_non_negative("stock"), col(used_col)),
        )
    )


def compute_source_mix(movements: DataFrame) -> DataFrame:
    """Break down incoming supply by source for each unit of measure and week."""
    sources = ["purchased", "allocated", "donated"]
    total_inflow = col("purchased") + col("allocated") + col("donated")
    return (
        with_ledger_columns(movements.filter(is_inflow()))
        .groupBy("name", _message_week_start())
        .agg(*sum_columns(sources))
        .groupBy(extract_unit(col("name")).alias("unit"), "week_start")
        .agg(*sum_columns(sources), count("*").alias("item_count"))
        .withColumn("donated_share", safe_divide(col("donated"), total_inflow))
    )


def consumption_ranking(movements: DataFrame) -> DataFrame:
    """Rank consumed items by descending consumption and add their cumulative share of the total."""
    consumption = (
        movements.filter(is_category(CONSUMED))
        .groupBy("name")
        .agg(F.sum("count").alias("used"))
    )
    items = sort_into_chunks(
        consumption.filter(col("used") > 0), [desc("used"), "name"]
    )
    ranked = with_running_aggregates(
        items, [], rank_no=running_sum(lit(1)), used_so_far=running_sum("used")
    )
    share = col("used_so_far") / items.select(F.sum("used")).scalar()
    return ranked.select("name", "used", "rank_no", share.alias("cumulative_share"))


def compute_consumption_per_case(movements: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each item's weekly consumption per new confirmed case in the province `series`."""
    weekly_cases = series.groupBy(week_start("stat_date").alias("week_start")).agg(
        F.sum("confirmedIncr").alias("new_cases")
    )
    # Safe to broadcast: four-digit years limit the table to 522,000 weeks for any input.
    return (
        movements.filter(is_category(CONSUMED))
        .groupBy("name", _message_week_start())
        .agg(F.sum("count").alias("used"))
        .join(broadcast(weekly_cases), "week_start", "left")
        .select("name", "week_start", "used", "new_cases")
        .withColumn("used_per_case", safe_divide(col("used"), col("new_cases")))
    )


def group_name_variants(movements: DataFrame) -> DataFrame:
    """Map each name variant to its item's most frequent spelling and combined stock."""
    variants = checkpoint(
        movements.groupBy("name")
        .agg(count("*").alias("movements"), F.sum(stock_change()).alias("stock"))
        .withColumn("item", normalize_name("name"))
    )
    items = variants.groupBy("item").agg(
        min_by("name", struct(-col("movements"), "name")).alias("canonical_name"),
        F.sum("stock").alias("merged_stock"),
    )
    return variants.join(items, "item").select(
        "name", "canonical_name", "movements", "merged_stock"
    )


def _last_day(daily_totals: DataFrame) -> Column:
    return daily_totals.select(F.max("day")).scalar()


def _message_week_start() -> Column:
    return week_start(utc_date("timestamp")).alias("week_start")
