"""Linear models for trip duration and rider type, trained on older batches to score the latest.

Features are column expressions that are finite for every trip, so no row is ever dropped for a
missing or unseen value.
"""

import json
import logging
import math

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import MINUTES_PER_DAY, is_weekend
from tripmart.models.trips import (
    CASUAL,
    ELECTRIC,
    RIDER_TYPES,
    filter_valid_duration_trips,
)
from tripmart.operators.materialize import materialize_with_stats, spill_to_parquet
from tripmart.storage.files import Folder

logger = logging.getLogger(__name__)

# Straight-line distances above this indicate bad coordinates rather than a real ride.
LONGEST_RIDE_KM = 50

# Fallback prediction when there is no training data.
USUAL_MINUTES = 10

_CONSTANT_MODEL_FILE = "constant.json"

_INPUT_COLUMNS = (
    "ride_id",
    "rider_type",
    "rideable_type",
    "duration_minutes",
    "distance_km",
    "is_round_trip",
    "has_end_station",
    "started_date_local",
    "started_hour_local",
    "_batch_month",
)


def predict_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the duration model, then score the latest batch with it."""
    inputs, is_holdout = _prepare_holdout_split(trips)
    valid_trips = filter_valid_duration_trips(inputs).where(
        F.col("distance_km") <= LONGEST_RIDE_KM
    )
    fit_duration_model(valid_trips.where(~is_holdout), model_path)
    scored = score_durations(valid_trips.where(is_holdout), model_path)
    return scored.select("ride_id", "duration_minutes", "predicted_minutes")


def fit_duration_model(trips: DataFrame, model_path: str) -> None:
    """Fit a linear regression on log duration in a single pass and save the model.

    Durations are long-tailed. Fitting on the log scale targets the median rather than the mean.
    """
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    _fit(estimator, trips, _duration_features(), F.log("duration_minutes"), model_path)


def score_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_minutes` from a saved model. No feature depends on the trip's end time."""
    scored = trips
    log_minutes = _load_constant_prediction(
        trips, model_path, untrained=math.log(USUAL_MINUTES)
    )
    if log_minutes is None:
        model = LinearRegressionModel.load(model_path)
        scored = model.transform(
            trips.withColumn("features", _assemble_features(_duration_features()))
        )
        log_minutes = F.col("prediction")
    minutes = _clamp(F.exp(log_minutes), 1 / 60, MINUTES_PER_DAY)
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def predict_rider_types(trips: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the rider model, then score the latest batch and all unlabelled trips."""
    inputs, is_holdout = _prepare_holdout_split(trips)
    is_training = ~is_holdout & F.coalesce(
        F.col("rider_type").isin(*RIDER_TYPES), F.lit(False)
    )
    fit_rider_model(inputs.where(is_training), model_path)
    scored = score_rider_types(inputs.where(~is_training), model_path)
    return scored.select("ride_id", "rider_type", "casual_probability")


def fit_rider_model(
    labelled_trips: DataFrame, model_path: str, most_steps: int = 1000
) -> None:
    """Fit and save a logistic regression that classifies riders as casual or member.

    Training runs until convergence, or stops with a warning after `most_steps` iterations.
    """
    is_casual = (F.col("rider_type") == CASUAL).cast("double")
    estimator = LogisticRegression(maxIter=most_steps, regParam=1e-4, tol=1e-4)
    model = _fit(estimator, labelled_trips, _rider_features(), is_casual, model_path)
    if model and model.summary.totalIterations >= most_steps:
        logger.warning("The rider model had not converged after %d steps", most_steps)


def score_rider_types(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `casual_probability` from a saved model."""
    scored = trips
    probability = _load_constant_prediction(trips, model_path, untrained=0.5)
    if probability is None:
        model = LogisticRegressionModel.load(model_path)
        scored = model.transform(
            trips.withColumn("features", _assemble_features(_rider_features()))
        )
        probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*trips.columns, probability.alias("casual_probability"))


def _duration_features() -> list[Column]:
    # Straight-line distance is uninformative for round trips.
    km = F.when(
        ~F.col("is_round_trip"), _clamp(F.col("distance_km"), 0, LONGEST_RIDE_KM)
    )
    log_km = F.log(km + 0.2)
    indicators = [F.col("rideable_type") == ELECTRIC, F.col("rider_type") == CASUAL]
    return [
        F.col("is_round_trip"),
        log_km,
        log_km * log_km,
        *(km.isNotNull() & indicator for indicator in indicators),
        *(F.when(indicator, log_km) for indicator in indicators),
        *_time_features(),
    ]


def _rider_features() -> list[Column]:
    minutes = _clamp(F.col("duration_minutes"), 0.5, 240)
    is_direct = ~F.col("is_round_trip") & F.col("distance_km").between(
        0.05, LONGEST_RIDE_KM
    )
    log_pace = F.when(
        is_direct, F.log(_clamp(minutes / (F.col("distance_km") + 0.2), 1.5, 30))
    )
    return [
        F.col("is_round_trip"),
        F.col("has_end_station"),
        F.col("rideable_type") == ELECTRIC,
        F.col("duration_minutes") > MINUTES_PER_DAY,
        F.log(minutes),
        log_pace - 1.8,
        log_pace.isNull(),
        *_time_features(),
    ]


def _time_features() -> list[Column]:
    weekend = is_weekend(F.col("started_date_local"))
    hour = F.col("started_hour_local")
    return [
        weekend,
        ~weekend & hour.between(6, 9),
        ~weekend & hour.between(16, 19),
        hour < 6,
    ]


def _prepare_holdout_split(trips: DataFrame) -> tuple[DataFrame, Column]:
    """Return the materialized model inputs and a predicate that selects the latest batch."""
    inputs = materialize_with_stats(
        trips.select(*_INPUT_COLUMNS), spill_to_parquet, newest=F.max("_batch_month")
    )
    return inputs.rows, F.col("_batch_month") == F.lit(inputs.metrics["newest"])


def _fit(
    estimator: Estimator,
    trips: DataFrame,
    features: list[Column],
    label: Column,
    model_path: str,
) -> Model | None:
    """Fit and save a model. If the label is constant, save its value instead (null if no data)."""
    min_label, max_label = trips.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        Folder(trips.sparkSession, model_path).create_text(
            _CONSTANT_MODEL_FILE, json.dumps(min_label)
        )
        return None
    model = estimator.fit(
        trips.select(
            _assemble_features(features).alias("features"), label.alias("label")
        )
    )
    model.save(model_path)
    return model


def _load_constant_prediction(
    trips: DataFrame, model_path: str, untrained: float
) -> Column | None:
    """Load the constant label saved in place of a model, or return None if there is none.

    Falls back to `untrained` if the training set was empty.
    """
    folder = Folder(trips.sparkSession, model_path)
    if not folder.has(_CONSTANT_MODEL_FILE):
        return None
    return F.coalesce(
        F.lit(json.loads(folder.read_text(_CONSTANT_MODEL_FILE))), F.lit(untrained)
    )


def _assemble_features(features: list[Column]) -> Column:
    return array_to_vector(
        F.array([F.zeroifnull(value.cast("double")) for value in features])
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
