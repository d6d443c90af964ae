"""Shortage detection by replaying each item's movements in send order.

The replays look sequential, but each is a running sum followed by another running aggregate, so
the movements of a high-volume item are distributed across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    when,
)

from epitally.functions.dates import utc_date, utc_midnight
from epitally.operators.ledger import stock_change
from epitally.operators.ordered import (
    CHUNK_COL,
    CHUNK_ROWS,
    SORT_POSITION_COL,
    latest_per_key,
    running_sum,
    sort_into_chunks,
    with_running_aggregates,
)
from epitally.schemas import SEND_ORDER


def stock_changes(movements: DataFrame) -> DataFrame:
    """Select the columns needed for a replay: item name, send order and stock `change`."""
    return movements.select("name", *SEND_ORDER, stock_change().alias("change"))


def replay_with_zero_floor(
    changes: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute each item's balance with stock floored at zero, and the resulting unmet demand.

    Cumulative unmet demand equals the largest deficit of the unfloored stock. A movement therefore
    falls short exactly when it takes that stock to a new minimum below zero. Each chunk is
    replayed from zero; its sum and minimum then determine the next chunk's opening state.
    """
    chunk_window = Window.partitionBy("name", CHUNK_COL).orderBy(SORT_POSITION_COL)
    prior_chunks_window = (
        Window.partitionBy("name")
        .orderBy(CHUNK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replayed = (
        sort_into_chunks(changes, ["name", *SEND_ORDER], chunk_rows)
        .withColumn(
            "gain",
            F.sum("change").over(
                chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "dip",
            F.min("gain").over(chunk_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    opening_stock = col("opening")
    chunk_stats = (
        replayed.groupBy("name", CHUNK_COL)
        .agg(F.sum("change").alias("total"), F.min("gain").alias("lowest"))
        .withColumn(
            "opening", coalesce(F.sum("total").over(prior_chunks_window), lit(0))
        )
        .withColumn(
            "low", F.min(opening_stock + col("lowest")).over(prior_chunks_window)
        )
    )
    stock_levels = replayed.join(chunk_stats, ["name", CHUNK_COL]).withColumn(
        "stock", opening_stock + col("gain")
    )
    is_shortfall = col("stock") < least("low", opening_stock + col("dip"), lit(0))
    unmet_demand = -least(F.min("stock"), lit(0))
    return stock_levels.groupBy("name").agg(
        (F.sum("change") + unmet_demand).alias("on_hand"),
        unmet_demand.alias("unmet"),
        count_if(is_shortfall).alias("short_movements"),
        F.min(when(is_shortfall, col("timestamp"))).alias("first_short_at"),
    )


def replay_steps(
    changes: DataFrame,
    opening_state: DataFrame | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Sort `changes` into chunks for a replay.

    `opening_state` has at most one `closing_states` row per item, from before the item's `changes`.
    The replay resumes from that state without reprocessing earlier movements.
    """
    steps = changes.withColumns({"step": lit(0), "day": utc_date("timestamp")})
    if opening_state is not None:
        steps = steps.unionByName(
            _opening_state_to_steps(opening_state), allowMissingColumns=True
        )
    return sort_into_chunks(steps, ["name", *SEND_ORDER, "step"], chunk_rows)


def shortage_start_events(steps: DataFrame) -> DataFrame:
    """Return the `replay_steps` rows that take their item's stock from non-negative to negative."""
    stock_levels = with_running_aggregates(steps, ["name"], stock=running_sum("change"))
    return stock_levels.filter((col("stock") < 0) & (col("stock") >= col("change")))


def shortage_days(steps: DataFrame) -> DataFrame:
    """Aggregate `replay_steps` into one row per item, day with movements, and `spell` that day.

    A spell starts with each movement that opens a shortage and lasts until the next such movement;
    spell 0 is the period before the first. Each row holds its spell's state at the end of the day:
    the `stock`, the movement that opened the shortage, its `lowest_stock` and when it closed.
    """
    stock_levels = with_running_aggregates(steps, ["name"], stock=running_sum("change"))
    stock = col("stock")
    was_short = stock - col("change") < 0
    opens_shortage = ~was_short & (stock < 0)
    closes_shortage = was_short & (stock >= 0)
    # Each field is a minimum over the spell's rows, so a running minimum carries it across days.
    shortage_fields = {
        "partition": when(opens_shortage, col("partition")),
        "offset": when(opens_shortage, col("offset")),
        "opened_at": when(opens_shortage, col("timestamp")),
        "closed_at": when(closes_shortage, col("timestamp")),
        "lowest_stock": stock,
    }
    running_window = Window.partitionBy("name", "spell").orderBy("day")
    return (
        with_running_aggregates(
            stock_levels, ["name"], spell=running_sum(opens_shortage.cast("long"))
        )
        .groupBy("name", "day", "spell")
        .agg(
            max_by(stock, SORT_POSITION_COL).alias("stock"),
            *(F.min(value).alias(name) for name, value in shortage_fields.items()),
        )
        .withColumns(
            {name: F.min(name).over(running_window) for name in shortage_fields}
        )
    )


def closing_states(daily_states: DataFrame) -> DataFrame:
    """Return the last `shortage_days` row per item and day."""
    value_columns = [
        name for name in daily_states.columns if name not in ("name", "day", "spell")
    ]
    return latest_per_key(daily_states, ["name", "day"], value_columns, order=["spell"])


def shortage_alerts(daily_states: DataFrame) -> DataFrame:
    """Return one row per shortage in `shortage_days`, keyed by the movement that opened it."""
    return (
        daily_states.filter(isnotnull("opened_at"))
        .groupBy("name", "spell", "partition", "offset", "opened_at")
        .agg(
            F.min("closed_at").alias("closed_at"),
            F.min("lowest_stock").alias("lowest_stock"),
        )
        .drop("spell")
    )


def _opening_state_to_steps(opening_state: DataFrame) -> DataFrame:
    """Build two changes per item that restore its open shortage's minimum, then its stock."""
    is_short = col("stock") < 0
    min_stock = when(is_short, col("lowest_stock")).otherwise(0)
    return opening_state.select(
        "name",
        "day",
        coalesce("opened_at", utc_midnight(col("day"))).alias("timestamp"),
        "partition",
        "offset",
        posexplode(array(min_stock, col("stock") - min_stock)).alias("step", "change"),
    )
