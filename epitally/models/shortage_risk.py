"""Predict the probability that each item's stock will be negative in one week.

Stock behaves much like a random walk, so the features are its distance from zero relative to its
typical weekly change (`margin`) and its directional trend (`drift`). A logistic regression is
trained on snapshots taken at the start of earlier weeks.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from epitally.functions.dates import SECONDS_PER_DAY
from epitally.functions.measures import sum_where
from epitally.operators.ledger import stock_change
from epitally.storage import checkpoint


def build_item_snapshots(
    movements: DataFrame, as_of: datetime, lookback_weeks: int = 4
) -> DataFrame:
    """Build a snapshot of each item `weeks_ago` weeks before `as_of`, for 0 to `lookback_weeks`.

    `stock`, `margin` and `drift` use only movements before the snapshot time. The label
    `went_short` is true if stock was negative at the end of the following week.
    """
    offset_micros = unix_micros("timestamp") - unix_micros(lit(as_of))
    weekly_totals = movements.groupBy(
        "name", floor(offset_micros / (7 * SECONDS_PER_DAY * 1_000_000)).alias("week")
    ).agg(
        count("*").alias("moves"),
        F.sum(stock_change()).alias("change"),
        F.sum(signum(stock_change())).alias("direction"),
        # Average sizes on a log scale so that one mistyped count does not dominate.
        F.sum(log1p(F.abs(stock_change()))).alias("log_size"),
    )

    age_weeks = -(col("week") + col("weeks_ago"))
    movement_count = sum_where(age_weeks > 0, "moves")
    stock = sum_where(age_weeks > 0, "change")
    recent_count = sum_where(age_weeks.between(1, 2), "moves")
    weekly_rate = (recent_count + try_divide(movement_count, F.max(age_weeks))) / 3
    step_size = exp(try_divide(sum_where(age_weeks > 0, "log_size"), movement_count))
    margin = try_divide(stock + 0.5, step_size * sqrt(weekly_rate))
    drift = try_divide(sum_where(age_weeks > 0, "direction"), movement_count) * sqrt(
        weekly_rate
    )
    return (
        weekly_totals.withColumn(
            "weeks_ago", explode(lit(list(range(lookback_weeks + 1))))
        )
        .filter(age_weeks >= 0)
        .groupBy("name", "weeks_ago")
        .agg(
            movement_count.alias("moves"),
            stock.alias("stock"),
            (F.sum("change") < 0).alias("went_short"),
            _stable_asinh(margin).alias("margin"),
            _stable_asinh(drift).alias("drift"),
        )
        .filter(col("moves") > 0)
    )


def fit(snapshots: DataFrame) -> LogisticRegressionModel:
    """Fit the model on `build_item_snapshots` rows with known outcomes.

    Two synthetic examples, one per class, act as a weak prior. They keep the fit well-defined when
    the training data is empty or contains only one class.
    """
    was_short = col("id") == 1
    prior = snapshots.sparkSession.range(0, 2, numPartitions=1).select(
        was_short.alias("went_short"),
        when(was_short, -1.0).otherwise(1.0).alias("margin"),
        lit(0.0).alias("drift"),
    )
    examples = snapshots.select(*prior.columns).unionByName(prior)
    training_df = examples.select(
        _feature_vector(), col("went_short").cast("double").alias("label")
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)


def score(model: LogisticRegressionModel, snapshots: DataFrame) -> DataFrame:
    """Score each item snapshot, returning the shortage probability as `risk`."""
    scored = model.transform(snapshots.select("*", _feature_vector()))
    return scored.select(
        "name", "stock", "went_short", vector_to_array("probability")[1].alias("risk")
    )


def predict_shortage_risk(
    movements: DataFrame, as_of: datetime, model_dir: str, lookback_weeks: int = 4
) -> DataFrame:
    """Train on `lookback_weeks` before `as_of`, save and reload the model, then score all items."""
    snapshots = checkpoint(build_item_snapshots(movements, as_of, lookback_weeks))
    fit(snapshots.filter(col("weeks_ago") > 0)).save(model_dir)
    return score(
        LogisticRegressionModel.load(model_dir), snapshots.filter(col("weeks_ago") == 0)
    )


def _stable_asinh(value: Column) -> Column:
    """Compute a numerically stable asinh. Spark's loses all precision on large negative values."""
    return signum(value) * asinh(F.abs(value))


def _feature_vector() -> Column:
    return array_to_vector(array("margin", "drift")).alias("features")
