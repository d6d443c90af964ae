"""Audit checks that flag ledger discrepancies and outlier movements for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, log

from epitally.functions.measures import safe_divide, sum_columns
from epitally.functions.names import extract_unit
from epitally.operators.joins import broadcast_if_small
from epitally.schemas import CATEGORIES
from epitally.storage import checkpoint

# Well above normal variation in movement size, and well below a 100x typo (two extra zeros).
OUTLIER_FACTOR = 10**1.5

_PEER_GROUP_COLUMNS = ("name", "unit", "category")


def find_stock_discrepancies(ledger: DataFrame) -> DataFrame:
    """Return items whose stock differs from the sum of their movements, with the `adjustment`."""
    booked = sum(col(category.column) for category in CATEGORIES)
    return ledger.filter(col("stock") != booked).select(
        "name",
        "stock",
        booked.alias("booked"),
        (col("stock") - booked).alias("adjustment"),
    )


def find_outlier_movements(
    movements: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return the movements larger than `factor` times their item's `typical` size.

    The typical size is the leave-one-out geometric mean of the item's non-zero movements. It is
    robust to a few gross errors and supports partial aggregation. An item with a single movement
    falls back to the other movements with the same unit of measure, then the same category.
    """
    size = F.abs(col("count").cast("long"))
    columns = ["partition", "offset", "name", "count"]
    unit = extract_unit(col("name")).alias("unit")
    candidates = checkpoint(
        movements.filter(size > 0).select(*columns, unit, "category")
    )
    partial_stats = checkpoint(
        candidates.groupBy(*_PEER_GROUP_COLUMNS).agg(
            count("*").alias("moves"), F.sum(log(size)).alias("logs")
        )
    )
    for group_col in _PEER_GROUP_COLUMNS:
        group_stats = broadcast_if_small(
            checkpoint(
                partial_stats.groupBy(group_col).agg(*sum_columns(["moves", "logs"]))
            )
        )
        peer_mean = exp(safe_divide(col("logs") - log(size), col("moves") - 1))
        candidates = candidates.join(group_stats, group_col).select(
            *candidates.columns, peer_mean.alias(f"by_{group_col}")
        )
    typical_size = coalesce(*(f"by_{group_col}" for group_col in _PEER_GROUP_COLUMNS))
    return candidates.filter(size > factor * typical_size).select(
        *columns, typical_size.alias("typical")
    )
