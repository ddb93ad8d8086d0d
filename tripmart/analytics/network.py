"""Station network analysis: change history, capacity and utilization."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import clock
from tripmart.functions.text import concat_matching_labels
from tripmart.models.stations import TRACKED_COLUMNS
from tripmart.operators.history import is_open
from tripmart.operators.joins import with_group_share
from tripmart.operators.materialize import checkpoint
from tripmart.operators.periods import collect_distinct_days
from tripmart.operators.ranking import top_per_group
from tripmart.operators.running import running_sum


def station_change_log(versions: DataFrame) -> DataFrame:
    """Convert station history into `first_seen`, `changed`, `removed` and `returned` events."""
    window = Window.partitionBy("station_id").orderBy("valid_from")
    with_adjacent = versions.withColumns(
        {
            "before": F.lag(F.struct("valid_to", *TRACKED_COLUMNS)).over(window),
            "next_from": F.lead("valid_from").over(window),
        }
    )
    prev_version = F.col("before")
    is_contiguous = prev_version["valid_to"] == F.col("valid_from")
    change_flags = {
        name: ~prev_version[name].eqNullSafe(F.col(name)) for name in TRACKED_COLUMNS
    }
    start_type = F.when(prev_version.isNull(), "first_seen").when(
        is_contiguous, "changed"
    )
    is_removed = ~is_open() & ~F.col("valid_to").eqNullSafe(F.col("next_from"))

    start_event = F.struct(
        clock.utc_date(F.col("valid_from")).alias("change_date"),
        start_type.otherwise("returned").alias("change_type"),
        F.when(is_contiguous, concat_matching_labels(change_flags)).alias(
            "changed_columns"
        ),
        F.when(is_contiguous, prev_version["capacity"]).alias("capacity_before"),
        F.col("capacity").alias("capacity_after"),
    )
    end_event = F.struct(
        clock.utc_date(F.col("valid_to")).alias("change_date"),
        F.when(is_removed, "removed").alias("change_type"),
        F.lit(None).alias("changed_columns"),
        F.col("capacity").alias("capacity_before"),
        F.lit(None).alias("capacity_after"),
    )
    events = with_adjacent.select(
        "station_id", F.inline(F.array(start_event, end_event))
    )
    return events.where(F.col("change_type").isNotNull())


def daily_capacity(versions: DataFrame, last_day: date | None) -> DataFrame:
    """Count stations, docks and chargers per region and day through `last_day`, filling feed gaps.

    Each version contributes a positive delta at `valid_from` and a negative one at `valid_to`. Only
    the regional running totals are exploded into daily rows, never the individual stations.
    """
    metrics = {
        "stations_cnt": F.lit(1),
        "docks_cnt": F.greatest("capacity", F.lit(0)),
        "removed_stations_cnt": F.when(F.col("capacity") == 0, 1).otherwise(0),
        "charging_stations_cnt": F.when(F.col("is_charging"), 1).otherwise(0),
    }
    bounds = F.array(
        F.struct(
            clock.utc_date(F.col("valid_from")).alias("since"), F.lit(1).alias("sign")
        ),
        F.struct(
            clock.utc_date(F.col("valid_to")).alias("since"), F.lit(-1).alias("sign")
        ),
    )
    grouped = versions.select("*", F.inline(bounds)).groupBy("region_id", "since")
    signed_sums = (
        F.sum(metric * F.col("sign")).alias(name) for name, metric in metrics.items()
    )
    deltas = grouped.agg(*signed_sums)
    next_change_date = F.lead("since").over(
        Window.partitionBy("region_id").orderBy("since")
    )
    running_totals = deltas.select(
        "region_id",
        "since",
        F.least(F.date_sub(next_change_date, 1), F.lit(last_day)).alias("until"),
        *(running_sum(name, ["region_id"], ["since"]).alias(name) for name in metrics),
    )
    days = F.explode(clock.date_range(F.col("since"), F.col("until"))).alias("date_day")
    return running_totals.where(F.col("stations_cnt") > 0).select(
        days, "region_id", *metrics
    )


def capacity_change_effect(
    changes: DataFrame, daily: DataFrame, window_days: int = 14
) -> DataFrame:
    """Compare station traffic in the `window_days` before and after each capacity change.

    `relative_change` divides station growth by network growth to control for seasonality and
    weather. A value above 1 means the station outperformed the network.
    """
    change_cols = ["station_id", "change_date", "capacity_before", "capacity_after"]
    resized = checkpoint(
        changes.where(F.col("capacity_before") != F.col("capacity_after")).select(
            change_cols
        )
    )
    traffic = checkpoint(
        daily.select("station_id", "date_day", _event_count().alias("events"))
    )
    network_traffic = traffic.groupBy("date_day").agg(F.sum("events").alias("events"))

    def sum_events(
        dates: DataFrame, counts: DataFrame, before_col: str, after_col: str
    ) -> DataFrame:
        offsets = F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
        days = dates.withColumn("offset", offsets).withColumn(
            "date_day", F.date_add("change_date", "offset")
        )
        joined = days.join(counts, counts.drop("events").columns, "left")
        return joined.groupBy(dates.columns).agg(
            F.zeroifnull(F.sum(F.when(F.col("offset") < 0, F.col("events")))).alias(
                before_col
            ),
            F.zeroifnull(F.sum(F.when(F.col("offset") >= 0, F.col("events")))).alias(
                after_col
            ),
        )

    per_station = sum_events(resized, traffic, "events_before_cnt", "events_after_cnt")
    baseline = sum_events(
        resized.select("change_date").distinct(),
        network_traffic,
        "all_before",
        "all_after",
    )
    ratio = F.try_divide(
        F.try_divide("events_after_cnt", "events_before_cnt"),
        F.try_divide("all_after", "all_before"),
    )
    return per_station.join(baseline, "change_date").select(
        *per_station.columns, ratio.alias("relative_change")
    )


def charging_need(daily: DataFrame, stations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each region's `top_n` stations without a charger, ranked by e-bike arrivals."""
    candidates = stations.where(~F.col("is_charging") & (F.col("capacity") > 0))
    flow_cols = ["electric_arrivals_cnt", "electric_departures_cnt"]
    totals = daily.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in flow_cols)
    )
    with_arrivals = totals.where(F.col("electric_arrivals_cnt") > 0).join(
        candidates.select("station_id", "region_id"), "station_id"
    )
    shares = with_group_share(
        with_arrivals, ["region_id"], "electric_arrivals_cnt", "region_share"
    )
    sort_cols = [F.desc("electric_arrivals_cnt"), "station_id"]
    top_stations = top_per_group(shares, ["region_id"], sort_cols, top_n, "region_rank")
    return top_stations.select(
        "region_id", "region_rank", "station_id", *flow_cols, "region_share"
    )


def feed_usage_mismatch(daily: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find stations with `idle` days (listed as operational, unused) or `ghost` days (the reverse).

    Only days with a feed snapshot are compared.
    """
    join_keys = ["station_id", "date_day"]
    with_docks = snapshots.where(
        F.col("station_id").isNotNull() & (F.col("capacity") > 0)
    )
    operational = (
        with_docks.select("station_id", "_snapshot_date").distinct().toDF(*join_keys)
    )
    has_snapshot = F.col("date_day").isin(
        collect_distinct_days(snapshots, "_snapshot_date")
    )
    usage = daily.where(has_snapshot).select(*join_keys, _event_count().alias("events"))

    is_unlisted = F.col("is_working").isNull()
    joined = operational.withColumn("is_working", F.lit(True)).join(
        usage, join_keys, "full"
    )
    station_counts = joined.groupBy("station_id").agg(
        F.count("is_working").alias("working_days_cnt"),
        F.count_if(F.col("events").isNull()).alias("idle_days_cnt"),
        F.count_if(is_unlisted).alias("ghost_days_cnt"),
        F.sum(F.when(is_unlisted, F.col("events")).otherwise(0)).alias(
            "ghost_events_cnt"
        ),
    )
    return station_counts.where(F.greatest("idle_days_cnt", "ghost_days_cnt") > 0)


def _event_count() -> Column:
    return F.col("departures_cnt") + F.col("arrivals_cnt")
