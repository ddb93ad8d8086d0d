"""Streaming jobs that monitor raw trip records for data quality and station outflow."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions import clock
from tripmart.models.staging import stg_trips
from tripmart.models.trips import explode_station_events
from tripmart.operators.periods import collect_distinct_days
from tripmart.quality.checks import is_missing
from tripmart.quality.suite import NULL_RATE_THRESHOLDS
from tripmart.schemas import BOOLEAN, DATE, TIMESTAMP, LONG, STRING, columns
from tripmart.storage.contract import Contract
from tripmart.storage.table import Table
from tripmart.streaming.job import StreamJob, UpsertJob

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

BATCH_QUALITY = Contract(
    columns(
        _batch_month=DATE,
        rows_cnt=LONG,
        null_start_cnt=LONG,
        null_end_cnt=LONG,
        null_position_cnt=LONG,
        backward_cnt=LONG,
        is_suspect=BOOLEAN,
    )
)
STATION_EVENTS = Contract(
    columns(
        ride_id=STRING,
        station_id=STRING,
        event_at=TIMESTAMP,
        is_arrival=BOOLEAN,
        day=DATE,
    ),
    partition_by="day",
)
DRAIN_ALERTS = Contract(
    columns(
        station_id=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        departures_cnt=LONG,
        arrivals_cnt=LONG,
        net_flow=LONG,
        day=DATE,
    ),
    partition_by="day",
)


class BatchQualityJob(StreamJob):
    """Counts nulls and negative durations per monthly batch, keeping one state row per month."""

    name = "batch_quality"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.figures = Table(spark, f"{base_path}/batch_quality", BATCH_QUALITY)

    def result(self) -> DataFrame:
        return self.figures.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = batch_quality(stream_df).writeStream.outputMode("complete")
        return writer.foreachBatch(self._publish)

    def _publish(self, metrics_df: DataFrame, batch_id: int) -> None:
        self.figures.overwrite(metrics_df, notes={"delivery": batch_id})


def batch_quality(raw_trips: DataFrame) -> DataFrame:
    """Compute `BATCH_QUALITY` metrics, flagging months over the fact table's null-rate limits."""
    coordinate_cols = ("start_lat", "start_lng", "end_lat", "end_lng")
    metrics_df = raw_trips.groupBy("_batch_month").agg(
        F.count("*").alias("rows_cnt"),
        F.count_if(is_missing("start_station_id")).alias("null_start_cnt"),
        F.count_if(is_missing("end_station_id")).alias("null_end_cnt"),
        F.count_if(reduce(or_, map(is_missing, coordinate_cols))).alias(
            "null_position_cnt"
        ),
        F.count_if(F.col("ended_at") < F.col("started_at")).alias("backward_cnt"),
    )
    limits = {
        "null_start_cnt": NULL_RATE_THRESHOLDS["start_station_id"],
        "null_end_cnt": NULL_RATE_THRESHOLDS["end_station_id"],
        "null_position_cnt": NULL_RATE_THRESHOLDS["distance_km"],
    }
    violations = (
        F.col(name) / F.col("rows_cnt") > limit for name, limit in limits.items()
    )
    return metrics_df.withColumn("is_suspect", reduce(or_, violations))


class DrainAlertsJob(UpsertJob):
    """Flags one-hour sliding windows in which a station lost at least `min_net_outflow` bikes.

    Events and alerts are both partitioned by the UTC date of the window start. Each micro-batch
    recomputes only the affected days, which also retracts alerts that no longer apply.
    """

    name = "drain_alerts"

    def __init__(self, spark: SparkSession, base_path: str, min_net_outflow: int = 3):
        super().__init__(spark, base_path)
        self.min_loss = min_net_outflow
        self.events = Table(spark, f"{base_path}/station_events", STATION_EVENTS)
        self.alerts = Table(spark, f"{base_path}/drain_alerts", DRAIN_ALERTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = _explode_events_by_day(batch_df)
        days = collect_distinct_days(incoming_df, "day")
        combined_df = self.events.read_partitions(days).unionByName(incoming_df)
        self.events.replace_partitions(combined_df.distinct())
        alerts_df = _find_drain_windows(
            self.events.read_partitions(days), self.min_loss
        )
        self.alerts.replace_partitions(alerts_df, clear=days)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")


def _explode_events_by_day(raw_trips: DataFrame) -> DataFrame:
    """Return one row per station event and window start date, dropping events with nulls."""
    events_df = explode_station_events(
        stg_trips(raw_trips), "ride_id", event_at=("started_at", "ended_at")
    )
    event_time = F.col("event_at")
    lookback_time = clock.plus_seconds(
        event_time, (SLIDE_MINUTES - WINDOW_MINUTES) * 60
    )
    days = F.array_distinct(
        F.array(clock.utc_date(lookback_time), clock.utc_date(event_time))
    )
    return events_df.dropna().withColumn("day", F.explode(days))


def _find_drain_windows(events_df: DataFrame, min_net_outflow: int) -> DataFrame:
    slide = SLIDE_MINUTES * 60
    duration = WINDOW_MINUTES * 60
    slot = (F.floor(F.unix_seconds("event_at") / slide) * slide).alias("slot")
    slots_df = events_df.groupBy("day", "station_id", slot).agg(
        F.count_if(~F.col("is_arrival")).alias("departures_cnt"),
        F.count_if("is_arrival").alias("arrivals_cnt"),
    )
    # Before expanding into windows, prune slots with too few nearby departures to raise an alert.
    window_spec = Window.partitionBy("day", "station_id").orderBy("slot")
    nearby_departures = F.sum("departures_cnt").over(
        window_spec.rangeBetween(slide - duration, duration - slide)
    )
    candidates_df = slots_df.withColumn("around", nearby_departures).where(
        F.col("around") >= min_net_outflow
    )

    sliding_window = F.window(
        F.timestamp_seconds("slot"), f"{duration} seconds", f"{slide} seconds"
    )
    count_cols = ("departures_cnt", "arrivals_cnt")
    windows_df = candidates_df.groupBy("day", "station_id", sliding_window).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    net_flow = F.col("arrivals_cnt") - F.col("departures_cnt")
    starts_in_partition = clock.utc_date(F.col("window.start")) == F.col("day")
    return windows_df.where(
        starts_in_partition & (net_flow <= -min_net_outflow)
    ).select(
        "station_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *count_cols,
        net_flow.alias("net_flow"),
        "day",
    )
