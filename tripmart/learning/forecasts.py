"""Month-ahead forecasts from the full history, exponentially weighted toward recent days.

A single station or hour has too few trips to estimate a trend, but its share of network volume is
stable. Each series therefore keeps its weekday and weekend shares, which are scaled by the
network-wide forecast. A day's weight halves every `half_life_days`.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import date_range, hours_of_day, is_weekend
from tripmart.models.trips import RIDER_TYPES
from tripmart.operators.materialize import checkpoint
from tripmart.schemas import DATE, DOUBLE, LONG, STRING, columns
from tripmart.storage.contract import Contract

# Stations inactive for longer than this are excluded from the forecast.
ACTIVE_WINDOW_DAYS = 56

# Trend window in covered days. Growth is the ratio of the latest window to the previous one.
_TREND_DAYS = 28

# A day with at most this share of the typical daily volume is treated as missing data.
_MIN_COVERAGE_SHARE = 0.05

STATION_FORECAST = Contract(
    columns(
        station_id=STRING,
        date_day=DATE,
        departures_cnt=LONG,
        arrivals_cnt=LONG,
        predicted_departures=DOUBLE,
        predicted_arrivals=DOUBLE,
    ),
    not_null=("predicted_departures", "predicted_arrivals"),
)
DEMAND_FORECAST = Contract(
    columns(
        date_day=DATE,
        hour_of_day=LONG,
        rider_type=STRING,
        trips_cnt=LONG,
        predicted_trips=DOUBLE,
    ),
    not_null=("predicted_trips",),
)


def forecast_station_flows(
    daily: DataFrame, month: date | None, half_life_days: float = 28
) -> DataFrame:
    """Return predicted and actual daily departures and arrivals in `month` for active stations."""
    measures = {
        "departures_cnt": "predicted_departures",
        "arrivals_cnt": "predicted_arrivals",
    }
    return _forecast(daily, ["station_id"], measures, month, half_life_days)


def forecast_hourly_demand(
    hourly: DataFrame, month: date | None, half_life_days: float = 28
) -> DataFrame:
    """Return predicted and actual hourly trips in `month` for members and casual riders."""
    keys = ["hour_of_day", "rider_type"]
    known_riders = hourly.where(F.col("rider_type").isin(*RIDER_TYPES))
    counts = known_riders.groupBy("date_day", *keys).agg(
        F.sum("trips_cnt").alias("trips_cnt")
    )
    all_series = hourly.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(hours_of_day()).alias("hour_of_day"),
        F.explode(F.lit(list(RIDER_TYPES))).alias("rider_type"),
    )
    measures = {"trips_cnt": "predicted_trips"}
    return _forecast(counts, keys, measures, month, half_life_days, all_series)


def _forecast(
    counts: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    month: date | None,
    half_life_days: float,
    series: DataFrame | None = None,
) -> DataFrame:
    """Forecast daily counts for `series`, defaulting to all recently active series."""
    start = F.lit(month and month.replace(day=1)).cast("date")
    day = F.col("date_day")
    actuals = checkpoint(
        counts.where(day <= F.last_day(start)).select(*keys, day, *measures)
    )
    history = actuals.where(day < start)
    volumes = _filter_covered_days(
        dict(history.groupBy(day).agg(F.sum(sum(map(F.col, measures)))).collect())
    )
    level = _forecast_level(volumes)
    weight = F.pow(
        0.5, F.datediff(F.lit(max(volumes, default=None)), day) / half_life_days
    )

    def predict(measure: str, weekend: bool) -> Column:
        days = _days_of_type(volumes, weekend)
        # Multiply the series' weighted share of the network by the forecast daily network volume.
        network_total = sum(
            volumes[d] * 0.5 ** (_age_days(volumes, d) / half_life_days) for d in days
        )
        series_total = F.sum(F.when(day.isin(days), F.col(measure) * weight))
        return F.try_divide(series_total, F.lit(network_total)) * (
            level * _mean_volume(volumes, weekend)
        )

    estimates = history.groupBy(*keys).agg(
        F.max(day).alias("last_day"),
        *(
            F.array(predict(name, False), predict(name, True)).alias(alias)
            for name, alias in measures.items()
        ),
    )
    if series is None:
        target_series = estimates.where(
            F.datediff(start, "last_day") <= ACTIVE_WINDOW_DAYS
        )
    else:
        target_series = series.join(estimates, list(keys), "left")
    grid = target_series.withColumn(
        "date_day", F.explode(date_range(start, F.last_day(start)))
    )
    day_type = is_weekend(day).cast("int")
    return grid.join(actuals.where(day >= start), [*keys, "date_day"], "left").select(
        *keys,
        day,
        *(F.zeroifnull(name).alias(name) for name in measures),
        *(
            F.zeroifnull(F.col(name)[day_type]).alias(name)
            for name in measures.values()
        ),
    )


def _filter_covered_days(volumes: dict[date, int]) -> dict[date, int]:
    """Return the network volume for days with data coverage, sorted by date.

    A day with no trips, or with only a few spillover records from other batches, was never
    delivered. It indicates missing data rather than low demand.
    """
    typical = sum(volume**2 for volume in volumes.values()) / max(
        sum(volumes.values()), 1
    )
    return {
        day: volumes[day]
        for day in sorted(volumes)
        if volumes[day] > _MIN_COVERAGE_SHARE * typical
    }


def _age_days(volumes: dict[date, int], day: date) -> int:
    return (next(reversed(volumes)) - day).days


def _days_of_type(volumes: dict[date, int], weekend: bool) -> list[date]:
    """Return the covered weekend days or weekdays, falling back to all days if none match."""
    return [day for day in volumes if (day.weekday() >= 5) == weekend] or list(volumes)


def _mean_volume(volumes: dict[date, int], weekend: bool) -> float:
    return fmean([volumes[day] for day in _days_of_type(volumes, weekend)] or [0])


def _forecast_level(volumes: dict[date, int]) -> float:
    """Forecast daily network volume as a multiple of the weekday or weekend mean.

    Seasonal trends reverse, so recent growth is clamped and then damped by half on the log scale.
    """
    means = [_mean_volume(volumes, weekend) for weekend in (False, True)]
    ratios = [volume / means[day.weekday() >= 5] for day, volume in volumes.items()]
    recent = ratios[-_TREND_DAYS:] or [0]
    previous = ratios[-2 * _TREND_DAYS : -_TREND_DAYS]
    growth = fmean(recent) / fmean(previous) if len(previous) >= 7 else 1.0
    return fmean(recent) * min(max(growth, 0.5), 2.0) ** 0.5
