"""FIFO matching of supply lots to the movements that consumed them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    struct,
    unix_micros,
    when,
)

from epitally.functions.measures import clip_non_negative
from epitally.operators.joins import broadcast_if_small
from epitally.operators.ledger import stock_change
from epitally.operators.ordered import (
    CHUNK_ROWS,
    running_max,
    running_sum,
    sort_into_chunks,
    with_running_aggregates,
)
from epitally.schemas import SEND_ORDER
from epitally.storage import checkpoint


def match_lots_fifo(movements: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return one row per matched lot-issue pair, plus one per unmatched remainder on either side.

    A lot increases stock and an issue decreases it. The nth unit issued is the nth received, so
    each movement covers a range of unit numbers. At its start, each range is matched to the current
    range on the other side. Using a sort and a running maximum instead of a range join spreads a
    skewed item across tasks. `held_us` is negative if the issue precedes the lot.
    """
    change = col("change")
    lot = col("lot")
    issue = col("issue")
    received = clip_non_negative(change)
    issued = clip_non_negative(-change)
    changes = movements.select(
        "name", *SEND_ORDER, "category", stock_change().alias("change")
    )
    sorted_changes = sort_into_chunks(
        changes.filter(change != 0), ["name", *SEND_ORDER], chunk_rows
    )
    running_totals = with_running_aggregates(
        sorted_changes, ["name"], came=running_sum(received), went=running_sum(issued)
    )
    matched_units = sorted_changes.groupBy("name").agg(
        least(F.sum(received), F.sum(issued)).alias("matched")
    )

    range_end = when(change > 0, col("came")).otherwise(col("went"))
    range_struct = struct(range_end.alias("end"), *SEND_ORDER, "category")
    ranges = running_totals.select(
        "name",
        (range_end - F.abs(change)).alias("start"),
        when(change > 0, range_struct).alias("lot"),
        when(change < 0, range_struct).alias("issue"),
    )
    ranges = sort_into_chunks(ranges, ["name", "start"], chunk_rows)

    pairs = (
        with_running_aggregates(
            ranges, ["name"], lot=running_max(lot), issue=running_max(issue)
        )
        .filter(lot.isNotNull() & issue.isNotNull())
        .withColumn("units", least(lot["end"], issue["end"]) - col("start"))
    )
    remainders = ranges.join(
        broadcast_if_small(checkpoint(matched_units)), "name"
    ).withColumn(
        "units", coalesce(lot["end"], issue["end"]) - greatest("start", "matched")
    )
    return (
        pairs.unionByName(remainders.drop("matched"))
        .filter(col("units") > 0)
        .select(
            "name",
            *(
                lot[field].alias(f"lot_{field}")
                for field in ("partition", "offset", "category")
            ),
            *(
                issue[field].alias(f"issue_{field}")
                for field in ("partition", "offset")
            ),
            "units",
            (unix_micros(issue["timestamp"]) - unix_micros(lot["timestamp"])).alias(
                "held_us"
            ),
        )
    )
