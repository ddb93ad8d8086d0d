"""Streaming jobs that upsert raw trip records, keeping the latest record for each ride."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.reports import DEMAND_GRAIN, aggregate_hourly_demand
from tripmart.models.staging import stg_trips
from tripmart.models.trips import get_latest_records_single_scan, trips_enriched
from tripmart.operators.combine import union_all
from tripmart.operators.materialize import (
    Measured,
    checkpoint,
    materialize_with_stats,
    spill_to_parquet,
)
from tripmart.operators.periods import collect_distinct_days
from tripmart.schemas import DATE, RPT_TRIPS_HOURLY, STAGED_TRIPS, columns
from tripmart.storage.contract import Contract
from tripmart.storage.table import Table
from tripmart.streaming.job import UpsertJob

_DURATION_COLUMN = "duration_minutes_under_24h_sum"
_COUNT_COLUMNS = ("trips_cnt", "trips_under_24h_cnt")

# Rides are partitioned by local start date, falling back to the batch month if it is null.
LATEST_TRIPS = Contract(
    columns(*STAGED_TRIPS, day=DATE), ("ride_id",), partition_by="day"
)
HOURLY_DEMAND = Contract(
    columns(
        *(
            RPT_TRIPS_HOURLY[name]
            for name in (*DEMAND_GRAIN, *_COUNT_COLUMNS, _DURATION_COLUMN)
        )
    ),
    not_null=("date_day",),
    partition_by="date_day",
)


@dataclass(frozen=True)
class _UpsertBatch:
    """A micro-batch's ride ids, their rows before and after the upsert, and the affected days."""

    ids: Measured
    before: DataFrame
    after: DataFrame
    days: list[date]


class LatestTripsJob(UpsertJob):
    """Maintains the latest record for each ride, regardless of arrival order.

    Each micro-batch scans the stored ids, but fully reads and rewrites only affected partitions.
    """

    name = "latest_trips"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.rides = Table(spark, f"{base_path}/{self.name}/rides", LATEST_TRIPS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(self._plan(batch_df))

    def result(self) -> DataFrame:
        return self.rides.read().drop("day")

    def _plan(self, batch_df: DataFrame) -> _UpsertBatch:
        day = F.coalesce(F.to_date("started_at_local"), "_batch_month")
        latest_df = get_latest_records_single_scan(stg_trips(batch_df)).withColumn(
            "day", day
        )
        metric_exprs = {
            "days": F.collect_set("day"),
            "least": F.min("ride_id"),
            "most": F.max("ride_id"),
        }
        incoming = materialize_with_stats(latest_df, spill_to_parquet, **metric_exprs)
        ride_ids = materialize_with_stats(incoming.rows.select("ride_id"))
        in_id_range = F.col("ride_id").between(
            incoming.metrics["least"], incoming.metrics["most"]
        )

        def filter_matching_rides(stored_df: DataFrame) -> DataFrame:
            return stored_df.where(in_id_range).join(
                ride_ids.hinted, "ride_id", "left_semi"
            )

        matched_days = collect_distinct_days(
            filter_matching_rides(self.rides.read()), "day"
        )
        before_df = filter_matching_rides(self.rides.read_partitions(matched_days))
        after_df = incoming.rows
        if matched_days:
            before_df = checkpoint(before_df)
            after_df = checkpoint(
                get_latest_records_single_scan(before_df.unionByName(after_df))
            )
        return _UpsertBatch(
            ride_ids,
            before_df,
            after_df,
            sorted({*matched_days, *(incoming.metrics["days"] or ())}),
        )

    def _store(self, upsert: _UpsertBatch) -> None:
        stored_df = self.rides.read_partitions(upsert.days)
        unchanged_df = stored_df.join(upsert.ids.hinted, "ride_id", "left_anti")
        self.rides.replace_partitions(
            unchanged_df.unionByName(upsert.after), clear=upsert.days
        )


class HourlyDemandJob(LatestTripsJob):
    """Maintains hourly trip counts and durations, retracting records superseded by corrections."""

    name = "hourly_demand"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.demand = Table(spark, f"{base_path}/{self.name}/totals", HOURLY_DEMAND)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert = self._plan(batch_df)
        # Write the totals first, while the rides table still has the records to retract. If the job
        # fails between the two writes, the committed batch id prevents double counting on replay.
        if self.demand.notes.get("delivery") != batch_id:
            self.demand.replace_partitions(
                self._adjusted(upsert), upsert.days, {"delivery": batch_id}
            )
        self._store(upsert)

    def result(self) -> DataFrame:
        return self.demand.read()

    def _adjusted(self, upsert: _UpsertBatch) -> DataFrame:
        signed_inputs = (
            (self.demand.read_partitions(upsert.days), 1),
            (aggregate_hourly_demand(trips_enriched(upsert.before)), -1),
            (aggregate_hourly_demand(trips_enriched(upsert.after)), 1),
        )
        signed_df = union_all(
            df.withColumn("sign", F.lit(sign)) for df, sign in signed_inputs
        )
        duration_seconds = F.rint(F.col(_DURATION_COLUMN) * 60).cast("long")
        totals_df = signed_df.groupBy(*DEMAND_GRAIN).agg(
            *(
                F.sum(F.col(name) * F.col("sign")).alias(name)
                for name in _COUNT_COLUMNS
            ),
            (F.sum(duration_seconds * F.col("sign")) / 60).alias(_DURATION_COLUMN),
        )
        return totals_df.where(F.col("date_day").isNotNull() & (F.col("trips_cnt") > 0))
