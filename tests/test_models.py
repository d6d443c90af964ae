import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col

from epitally.models import clusters, curves, forecast, shortage_risk
from epitally.plans import inputs
from epitally.plans.modelling import FORECAST_FROM, RISK_AS_OF
from epitally.storage import checkpoint
from tests.support import (
    BOUGHT,
    INT_MAX,
    USED,
    make_timestamp,
    make_date,
    create_df,
    rows,
    create_series_df,
)

MOVEMENTS_SCHEMA = "name STRING, category STRING, count INT, timestamp TIMESTAMP"


@pytest.fixture(scope="module")
def sample_series(spark, data_root):
    return checkpoint(inputs.series(spark, str(data_root / "sf0.01")))


@pytest.fixture(scope="module")
def sample_movements(spark, data_root):
    return checkpoint(inputs.named_movements(spark, str(data_root / "sf0.01")))


def create_province_series(spark, measure, values_by_province, every=1):
    return create_series_df(
        spark,
        [
            (location_id, n * every, {measure: value})
            for location_id, values in values_by_province.items()
            for n, value in enumerate(values)
        ],
    )


def compute_roc_auc(scores, labels):
    positive_scores = scores[labels].to_numpy(float)
    negative_scores = scores[~labels].to_numpy(float)
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_growth_fit_recovers_daily_doubling_from_last_two_weeks(spark):
    cases = {1: [500] * 5 + [2**n - 1 for n in range(14)], 2: [-3, 0, -1], 3: [1, 2]}
    assert rows(
        curves.fit_exponential_growth(
            create_province_series(spark, "confirmedIncr", cases)
        )
    ) == [
        (1, make_date(18), 14, pytest.approx(2), pytest.approx(2**13)),
        (2, make_date(2), 3, 1, 1),
    ]


def test_enforce_monotonicity_pools_adjacent_violators(spark):
    counts = {1: [1, 5, 6, 1, 9], 2: [1, 1, 2], 3: [INT_MAX, INT_MAX - 1], 4: [-7]}
    monotonic_rows = rows(
        curves.enforce_monotonicity(
            create_province_series(spark, "confirmedCount", counts, every=3)
        )
    )
    assert [row[-1] for row in monotonic_rows] == [
        1,
        4,
        4,
        4,
        9,
        1,
        1,
        2,
        *[INT_MAX - 0.5] * 2,
        -7,
    ]


def test_sird_fit_recovers_rates_of_simulated_outbreak(spark):
    infection_rates = [0.30, 0.15, 0.04]
    recovery_rate = 0.09
    death_rate = 0.01
    active, cured, dead, entries = 100_000, 0, 0, []
    for day in range(-1, 21):
        infection_rate = infection_rates[max(day, 0) // 7]
        new_cases, recoveries, deaths = (
            round(active * rate) for rate in (infection_rate, recovery_rate, death_rate)
        )
        active, cured, dead = (
            active + new_cases - recoveries - deaths,
            cured + recoveries,
            dead + deaths,
        )
        if day != 10:
            counts = {
                "currentConfirmedCount": active,
                "curedCount": cured,
                "deadCount": dead,
            }
            entries.append((1, day, counts))
    zero_case_entries = [(2, day, {}) for day in range(7)]

    fit_pdf = curves.fit_sird_model(
        create_series_df(spark, entries + zero_case_entries)
    ).toPandas()
    unfitted_pdf = fit_pdf[fit_pdf.days == 0]
    fit_pdf = fit_pdf[fit_pdf.days > 0].sort_values("week_start")
    assert sorted(unfitted_pdf.locationId) == [1, 2] and unfitted_pdf.iloc[
        :, 3:
    ].isna().all(axis=None)
    assert list(fit_pdf.days) == [7, 5, 7]
    assert list(fit_pdf.infection_rate) == pytest.approx(infection_rates, rel=1e-3)
    assert list(fit_pdf.recovery_rate) == pytest.approx([recovery_rate] * 3, rel=1e-3)
    assert list(fit_pdf.death_rate) == pytest.approx([death_rate] * 3, rel=1e-3)
    assert list(fit_pdf.reproduction_number) == pytest.approx([3.0, 1.5, 0.4], rel=1e-3)
    assert all(fit_pdf.reproduction_low < [3.0, 1.5, 0.4])
    assert all(fit_pdf.reproduction_high > [3.0, 1.5, 0.4])
    assert all(fit_pdf.rmse < 2)


def test_sird_fit_covers_every_week_with_three_reporting_days(spark):
    days = [7 * week + weekday for week in range(10) for weekday in range(3)]
    series_df = create_series_df(
        spark, [(1, day, {"currentConfirmedCount": 2 ** (day % 7)}) for day in days]
    )
    assert (
        rows(curves.fit_sird_model(series_df), "days", "infection_rate")
        == [(2, 1.0)] * 10
    )


def test_reproduction_number_is_null_without_recoveries_or_deaths(spark):
    fit_df = curves.fit_sird_model(
        create_province_series(spark, "currentConfirmedCount", {1: [1, 2, 4, 8]})
    )
    assert rows(fit_df, "infection_rate", "reproduction_number", "rmse") == [
        (1.0, None, 0.0)
    ]


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    rng = random.Random(7)
    weekly_cases = {}
    for location_id in range(150):
        peak_week, amplitude = rng.uniform(0, 7), 10 ** rng.uniform(2, 5)
        weekly_cases[location_id] = [
            round(amplitude * math.exp(-((week - peak_week) ** 2) / 3))
            for week in range(8)
        ]
    series_df = create_province_series(spark, "confirmedIncr", weekly_cases, every=7)
    result = rows(clusters.cluster_curves(series_df))
    assert rows(clusters.cluster_curves(series_df.repartition(5))) == result

    clusters_pdf = pd.DataFrame(result, columns=["id", "total", "cluster", "distance"])
    shares = pd.DataFrame(weekly_cases.values()).div(clusters_pdf.total, axis=0)
    centroids = shares.groupby(clusters_pdf.cluster).mean()
    assigned_distances = np.linalg.norm(
        shares.to_numpy() - centroids.loc[clusters_pdf.cluster].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert (
        list(centroids.index) == list(clusters_pdf.groupby("cluster").id.min())
        and len(centroids) == 4
    )
    assert list(clusters_pdf.distance) == pytest.approx(assigned_distances)
    assert (assigned_distances - nearest_distances > 0.001).mean() <= 0.02


def test_clustering_is_scale_invariant_with_one_cluster_per_distinct_curve(spark):
    weekly_cases = {1: [1, 2], 2: [100, 200], 3: [5, -9], 4: [0, 0], 5: [1000, 2001]}
    clusters_df = clusters.cluster_curves(
        create_province_series(spark, "confirmedIncr", weekly_cases, every=7)
    )
    zero = pytest.approx(0)
    assert rows(clusters_df) == [
        (1, 3, 1, zero),
        (2, 300, 1, zero),
        (3, 5, 3, zero),
        (5, 3001, 5, zero),
    ]


def test_clustering_terminates_despite_rounding_error_in_tiny_shares(spark):
    series_df = create_province_series(
        spark, "confirmedIncr", {1: [1, INT_MAX - 1], 2: [1, 1]}, every=7
    )
    assert rows(clusters.cluster_curves(series_df), "cluster_id") == [(1,), (2,)]


def test_empty_cluster_is_reseeded(spark):
    series_df = create_province_series(
        spark, "confirmedIncr", {1: [1, 0], 2: [0, 1]}, every=7
    )
    _, centroids = clusters.settle(
        clusters.build_weekly_curves(series_df), [[0.5, 0.5], [9, 9]], 0, 0
    )
    assert sorted(centroids) == [[0, 1], [1, 0]]


@pytest.mark.parametrize("first_day", [make_date(35), FORECAST_FROM])
def test_forecast_beats_baseline_on_held_out_week(sample_series, first_day):
    forecast_pdf = forecast.forecast_cases(sample_series, first_day).toPandas()
    assert (
        forecast_pdf.locationId.nunique() >= 10
        and forecast_pdf.forecast.between(0, 1e6).all()
    )
    total_abs_error = (forecast_pdf.forecast - forecast_pdf.actual).abs().sum()
    assert (
        total_abs_error
        <= 0.9 * (forecast_pdf.baseline - forecast_pdf.actual).abs().sum()
    )


def test_forecast_does_not_leak_future_data(sample_series):
    history_df = sample_series.where(col("stat_date") < FORECAST_FROM)
    with_future, without_future = (
        rows(forecast.forecast_cases(series_df, FORECAST_FROM).drop("actual"))
        for series_df in (sample_series, history_df)
    )
    assert with_future == without_future


def test_forecast_falls_back_to_baseline_without_training_data(spark):
    cases = {1: [100] * 7 + [-7, 7, 7, 7, 7, 7, 7] + [-1, 3], 2: [1] * 13}
    forecast_rows = rows(
        forecast.forecast_cases(
            create_province_series(spark, "confirmedIncr", cases), make_date(14)
        )
    )
    assert forecast_rows == [
        (1, make_date(14 + n), actual, 6, 6)
        for n, actual in enumerate([0, 3, *[None] * 5])
    ]


def test_risk_beats_negative_stock_baseline_without_data_leakage(
    sample_movements, tmp_path
):
    def predict_risk(movements_df, model_dir):
        scored_df = shortage_risk.predict_shortage_risk(
            movements_df, RISK_AS_OF, str(tmp_path / model_dir)
        )
        return scored_df.toPandas().sort_values("name")

    scored_pdf = predict_risk(sample_movements, "all")
    auc = compute_roc_auc(scored_pdf.risk, scored_pdf.went_short)
    assert scored_pdf.risk.between(0, 1).all()
    assert auc >= 0.95 and auc > compute_roc_auc(
        scored_pdf.stock < 0, scored_pdf.went_short
    )
    assert LogisticRegressionModel.load(str(tmp_path / "all")).coefficients[0] < 0

    history_only_pdf = predict_risk(
        sample_movements.where(col("timestamp") < RISK_AS_OF), "past"
    )
    assert list(history_only_pdf.risk) == pytest.approx(list(scored_pdf.risk))


def test_risk_is_defined_without_history_and_for_extreme_stock(spark, tmp_path):
    movement_rows = [
        ("deep", USED, INT_MAX, make_timestamp(days=-1)),
        *[("deep", USED, 0, make_timestamp(days=-1))] * 50,
        ("turns", BOUGHT, 5, make_timestamp(microseconds=-1)),
        ("turns", USED, 6, make_timestamp(days=7, microseconds=-1)),
        ("turns", BOUGHT, 9, make_timestamp(days=7)),
        ("too new", USED, 1, make_timestamp()),
    ]
    movements_df = create_df(spark, movement_rows, MOVEMENTS_SCHEMA)
    scored_df = shortage_risk.predict_shortage_risk(
        movements_df, make_timestamp(), str(tmp_path / "model")
    )
    existing_shortage, future_shortage = rows(scored_df)
    assert (existing_shortage[:3], future_shortage[:3]) == (
        ("deep", -INT_MAX, True),
        ("turns", 5, True),
    )
    assert 0 <= future_shortage[3] < 0.5 < existing_shortage[3] <= 1
