"""Station flow analysis: arrivals, departures and net bike flow over time.

Most functions read `fct_station_daily`, which has at most one row per station and day, so even
the busiest station does not skew joins or window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import clock
from tripmart.models.stations import StationSource, with_station_columns
from tripmart.models.trips import explode_station_events
from tripmart.operators.joins import point_in_time_join
from tripmart.operators.materialize import materialize_with_stats
from tripmart.operators.running import compute_balance_extremes, running_sum

_FLOWS = ("departures_cnt", "arrivals_cnt", "net_flow")


def rebalancing_candidates(
    daily: DataFrame, stations: StationSource, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` stations by total net bike loss, ranked from the largest loss."""
    totals = daily.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in _FLOWS),
        F.count_if(F.col("net_flow") < 0).alias("losing_days_cnt"),
    )
    sort_cols = ("net_flow", "station_id")
    rank = (
        F.row_number().over(Window.orderBy(*sort_cols)).cast("long").alias("loss_rank")
    )
    candidates = totals.where(F.col("net_flow") < 0).orderBy(*sort_cols).limit(top_n)
    station_cols = ("station_name", "capacity")
    enriched = with_station_columns(
        candidates.select(rank, "*"), stations, station_cols
    )
    return enriched.select(
        "loss_rank", "station_id", *station_cols, *_FLOWS, "losing_days_cnt"
    )


def dense_station_days(
    daily: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per station and day, from the first to the last active calendar day.

    Idle days are zero-filled so that charts and averages include them. Each active day is exploded
    to fill the gap after it, so the full station-day grid is never shuffled or joined.
    """
    in_calendar = daily.join(calendar, "date_day", "left_semi")
    active = materialize_with_stats(
        in_calendar.select("station_id", "date_day", *_FLOWS),
        first=F.min("date_day"),
        last=F.max("date_day"),
    )
    first_day, last_day = (
        F.lit(active.metrics[bound]).cast("date") for bound in ("first", "last")
    )
    # Seed each station on the day before the period, so even stations without trips are filled.
    seed_rows = stations.select(
        "station_id", F.date_sub(first_day, 1).alias("date_day")
    )
    window = Window.partitionBy("station_id").orderBy("date_day")
    next_active_day = F.coalesce(
        F.lead("date_day").over(window), F.date_add(last_day, 1)
    )
    intervals = active.rows.unionByName(
        seed_rows, allowMissingColumns=True
    ).withColumns(
        {
            "days": F.datediff(next_active_day, "date_day"),
            "eve": F.first("date_day").over(window),
        }
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    is_idle = F.col("offset") > 0
    grid = intervals.where(F.col("eve") < first_day).withColumn("offset", offsets)
    return grid.select(
        "station_id",
        F.date_add("date_day", "offset").alias("date_day"),
        *(F.when(is_idle, 0).otherwise(F.col(name)).alias(name) for name in _FLOWS),
        is_idle.alias("is_idle"),
    ).where(F.col("date_day") >= first_day)


def rolling_net_flow(daily: DataFrame) -> DataFrame:
    """Return rolling (7 and 28 calendar days) and cumulative net flow per station and day."""
    window = Window.partitionBy("station_id").orderBy("day_number")
    frame_starts = {"7d": -6, "28d": -27, "to_date": Window.unboundedPreceding}
    rolling_sums = (
        F.sum("net_flow")
        .over(window.rangeBetween(frame_start, 0))
        .alias(f"net_flow_{suffix}")
        for suffix, frame_start in frame_starts.items()
    )
    with_day_number = daily.withColumn("day_number", F.unix_date("date_day"))
    return with_day_number.select("station_id", "date_day", "net_flow", *rolling_sums)


def drain_streaks(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each station's streaks of at least `min_days` consecutive days of negative net flow."""
    row_num = F.row_number().over(Window.partitionBy("station_id").orderBy("date_day"))
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    losses = daily.where(F.col("net_flow") < 0).withColumn(
        "run", F.date_sub("date_day", row_num)
    )
    streaks = losses.groupBy("station_id", "run").agg(
        F.min("date_day").alias("first_day"),
        F.max("date_day").alias("last_day"),
        F.count("*").alias("days_cnt"),
        (-F.sum("net_flow")).alias("bikes_lost"),
    )
    return streaks.where(F.col("days_cnt") >= min_days).drop("run")


def intraday_swing(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to serve the day's trips."""
    deltas = _local_events(trips).select(
        "station_id",
        F.col("event_at").cast("date").alias("date_day"),
        "event_at",
        F.when(F.col("is_arrival"), 1).otherwise(-1).alias("bikes"),
    )
    keys = ["station_id", "date_day"]
    min_balance = F.col("lowest")
    return compute_balance_extremes(
        deltas, keys, "event_at", "bikes", F.hour("event_at")
    ).select(
        *keys,
        F.greatest(-min_balance, F.lit(0)).alias("bikes_needed"),
        F.greatest("highest", F.lit(0)).alias("docks_needed"),
        F.when(min_balance < 0, F.col("lowest_at")).alias("lowest_at_local"),
        F.col("final").alias("net_flow"),
    )


def dock_sizing(
    swings: DataFrame, stations: DataFrame, percentile: int = 90
) -> DataFrame:
    """Compare each operational station's current capacity with its `intraday_swing` results.

    If a day's swing (maximum minus minimum balance) exceeds capacity, the station needs a truck
    regardless of its starting inventory. `docks_advised` is the `percentile` of active-day swings.
    """
    capacities = stations.where(F.col("capacity") > 0).select("station_id", "capacity")
    swing = (F.col("bikes_needed") + F.col("docks_needed")).alias("swing")
    window = Window.partitionBy("station_id")
    row_num = F.row_number().over(window.orderBy("swing"))
    joined = swings.select("station_id", swing).join(capacities, "station_id")
    ranked = joined.withColumn(
        "suffices", row_num * 100 >= F.count("*").over(window) * percentile
    )
    return ranked.groupBy("station_id", "capacity").agg(
        F.count("*").alias("active_days_cnt"),
        F.count_if(F.col("swing") > F.col("capacity")).alias("truck_days_cnt"),
        F.min(F.when(F.col("suffices"), F.col("swing"))).alias("docks_advised"),
        F.max("swing").alias("greatest_swing"),
    )


def hourly_flow_profile(trips: DataFrame) -> DataFrame:
    """Count each station's departures and arrivals for all 24 hours, on weekdays and weekends."""
    keys = ["station_id", "is_weekend"]
    events = _local_events(trips).withColumn(
        "is_weekend", clock.is_weekend(F.col("event_at").cast("date"))
    )
    counts = F.struct(
        F.count_if(~F.col("is_arrival")).alias("departures"),
        F.count_if("is_arrival").alias("arrivals"),
    )
    hour = F.hour("event_at").cast("long").alias("hour_of_day")
    hourly = events.groupBy(*keys, hour).agg(counts.alias("counts"))
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_of_day", "counts"))
    )
    profiles = hourly.groupBy(*keys).agg(counts_by_hour.alias("by_hour"))

    hour_counts = F.col("by_hour")[F.col("hour_of_day")]
    dense = profiles.withColumn("hour_of_day", F.explode(clock.hours_of_day())).select(
        *keys,
        "hour_of_day",
        F.zeroifnull(hour_counts["departures"]).alias("departures_cnt"),
        F.zeroifnull(hour_counts["arrivals"]).alias("arrivals_cnt"),
    )
    flows = dense.withColumn(
        "net_flow", F.col("arrivals_cnt") - F.col("departures_cnt")
    )
    cumulative_net_flow = running_sum("net_flow", keys, ["hour_of_day"])
    return flows.withColumn("net_flow_since_midnight", cumulative_net_flow)


def flow_vs_capacity(daily: DataFrame, station_history: DataFrame) -> DataFrame:
    """Return each station's monthly traffic and largest daily loss, normalized by noon capacity."""
    with_docks = station_history.where(F.col("capacity") > 0)
    capacities = materialize_with_stats(
        with_docks.select("station_id", "capacity", "valid_from", "valid_to")
    )
    at_noon = daily.withColumn("noon", clock.at_hour(F.col("date_day"), 12))
    joined = point_in_time_join(
        at_noon,
        capacities,
        {"station_id": "station_id"},
        "noon",
        {"capacity": "capacity"},
    )
    month = F.trunc("date_day", "month").alias("month_start_date")
    traffic = F.sum(F.col("departures_cnt") + F.col("arrivals_cnt"))
    return (
        joined.where(F.col("capacity").isNotNull())
        .groupBy("station_id", month)
        .agg(
            F.count("*").alias("days_cnt"),
            (traffic / F.sum("capacity")).alias("trips_per_dock_day"),
            F.max(-F.col("net_flow") / F.col("capacity")).alias("worst_loss_share"),
        )
    )


def _local_events(trips: DataFrame) -> DataFrame:
    events = explode_station_events(
        trips, event_at=("started_at_local", "ended_at_local")
    )
    return events.where(F.col("event_at").isNotNull())
