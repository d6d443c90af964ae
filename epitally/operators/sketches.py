"""Single-pass approximate statistics on supply movements, using mergeable fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from epitally.functions.dates import utc_date, week_start


def movement_quantiles(
    movements: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate movement size percentiles per category and week; each is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("count", fractions, math.ceil(1 / rank_error))
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    return (
        movements.groupBy(
            "category", week_start(utc_date("timestamp")).alias("week_start")
        )
        .agg(
            count("*").alias("movements"),
            estimates.cast("array<bigint>").alias("estimate"),
        )
        .select("category", "week_start", "movements", inline(pairs))
        .select("category", "week_start", "pct", "movements", "estimate")
    )


def active_items(movements: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct items moved per day, per week and overall.

    Daily HyperLogLog sketches of 2 ** `precision` registers are merged into the longer periods.
    The default has a standard error of 0.8%.
    """
    # Hash the names first: the sketch ignores empty strings, which are valid names.
    daily_sketches = movements.groupBy(utc_date("timestamp").alias("day")).agg(
        count("*").alias("movements"),
        hll_sketch_agg(xxhash64("name"), precision).alias("names"),
    )
    periods = map_from_arrays(
        lit(["day", "week", "all"]), array("day", week_start("day"), lit(None))
    )
    return (
        daily_sketches.select(
            "movements", "names", explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("movements").alias("movements"),
            hll_sketch_estimate(hll_union_agg("names")).alias("active_items"),
        )
    )


def frequent_items(
    movements: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all items with at least `min_share` of movements, and none below `min_share - error`.

    A frequent-items sketch with k counters has an error below 3.5 / k of the total. k is chosen to
    limit that to half of `error`, and the threshold is the midpoint of the two shares.
    """
    num_candidates = math.ceil(1 / (min_share - error))
    num_counters = max(math.ceil(3.5 / (error / 2)), num_candidates)
    top_k = call_function(
        "approx_top_k", col("name"), lit(num_candidates), lit(num_counters)
    )
    return (
        movements.agg(top_k.alias("top"), count("*").alias("total_movements"))
        .select(inline("top").alias("name", "estimate"), "total_movements")
        .filter(col("estimate") >= (min_share - error / 2) * col("total_movements"))
    )
