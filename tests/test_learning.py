"""Tests that ML models train on all available history without leakage from the holdout month."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.samples import make_table_df, make_trip, make_df
from tripmart.learning import forecasts, trip_models
from tripmart.models.staging import stg_trips
from tripmart.models.trips import trips_enriched
from tripmart.plans.live import LiveModels

LATEST_BATCH_MONTH = date(2026, 3, 1)


@pytest.fixture(scope="module")
def models(spark, awkward_dir):
    models = LiveModels(spark, awkward_dir)
    models.pin("fct_trips", "fct_station_daily")
    return models


def overwrite_holdout_column(df, date_column, column, value):
    is_holdout = F.col(date_column) >= LATEST_BATCH_MONTH
    return df.withColumn(column, F.when(is_holdout, value).otherwise(F.col(column)))


def test_rider_predictions_ignore_holdout_labels(models, tmp_path):
    trips = models["fct_trips"]
    variants = {
        "true": trips,
        "casual": overwrite_holdout_column(
            trips, "_batch_month", "rider_type", "casual"
        ),
    }
    baseline, relabelled = (
        collect_rows(
            trip_models.predict_rider_types(df, str(tmp_path / name)).drop("rider_type")
        )
        for name, df in variants.items()
    )
    assert baseline
    assert_same_rows(relabelled, baseline)


def test_saved_duration_model_scores_in_progress_trips(spark, models, tmp_path):
    model_path = str(tmp_path / "model")
    trip_models.predict_durations(models["fct_trips"], model_path)
    raw_trips = make_table_df(
        spark, "raw_trips", [make_trip("ended"), make_trip("under way", ended_at=None)]
    )
    scored = trip_models.score_durations(
        trips_enriched(stg_trips(raw_trips)), model_path
    )
    first, second = collect_sorted_values(scored, "predicted_minutes")
    assert first == second > 0


def test_forecast_ignores_holdout_month_actuals(models):
    daily = models["fct_station_daily"]
    baseline, inflated = (
        collect_rows(
            forecasts.forecast_station_flows(df, LATEST_BATCH_MONTH).drop(
                "departures_cnt"
            )
        )
        for df in (
            daily,
            overwrite_holdout_column(daily, "date_day", "departures_cnt", 1000),
        )
    )
    assert baseline
    assert_same_rows(inflated, baseline)


@pytest.mark.parametrize(
    "days_back",
    [
        range(1, 15),
        range(1, 32),
        range(1, 57),
        [*range(1, 10), *range(40, 99)],
        range(60, 99),
    ],
    ids=[
        "two weeks",
        "a month",
        "eight weeks",
        "a month is missing",
        "only older history",
    ],
)
def test_steady_demand_is_forecast_from_any_training_window(spark, days_back):
    def expected_demand(day):
        return 60 if day.weekday() >= 5 else 100

    days = [LATEST_BATCH_MONTH - timedelta(days=offset) for offset in days_back]
    rows = [(day, 8, "member", expected_demand(day)) for day in days] + [
        (date(2024, 5, 5), 8, "member", 1)
    ]
    hourly = make_df(
        spark,
        "date_day date, hour_of_day long, rider_type string, trips_cnt long",
        rows,
    )
    for row in collect_rows(
        forecasts.forecast_hourly_demand(hourly, LATEST_BATCH_MONTH)
    ):
        has_demand = (row["hour_of_day"], row["rider_type"]) == (8, "member")
        assert row["predicted_trips"] == pytest.approx(
            has_demand * expected_demand(row["date_day"]), rel=0.01
        )


def test_constant_training_labels_are_predicted_unchanged(spark, tmp_path):
    raw_trips = make_table_df(
        spark, "raw_trips", [make_trip("old", "2026-01"), make_trip("new", "2026-02")]
    )
    trips = trips_enriched(stg_trips(raw_trips))
    rider_predictions = trip_models.predict_rider_types(trips, str(tmp_path / "riders"))
    duration_predictions = trip_models.predict_durations(
        trips, str(tmp_path / "durations")
    )
    assert collect_sorted_values(rider_predictions, "casual_probability") == [0]
    assert collect_sorted_values(
        duration_predictions, "predicted_minutes"
    ) == pytest.approx([15])


def test_fit_logs_non_convergence_at_iteration_limit(models, tmp_path, caplog):
    labelled = models["fct_trips"].where("rider_type IN ('member', 'casual')")
    trip_models.fit_rider_model(labelled, str(tmp_path / "model"), most_steps=1)
    assert "had not converged" in caplog.text
