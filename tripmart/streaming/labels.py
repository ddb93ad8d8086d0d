"""Stream-static join of raw trip records to the station history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmart.models.staging import stg_trips
from tripmart.operators.joins import point_in_time_join
from tripmart.operators.materialize import materialize_with_stats
from tripmart.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, columns
from tripmart.streaming.job import StreamJob

_LABEL_SCHEMA = columns(
    is_matched=BOOLEAN, station_name=STRING, region_id=STRING, capacity=LONG
)
LABELLED_TRIPS = columns(
    *columns(
        ride_id=STRING,
        _source_file=STRING,
        start_station_id=STRING,
        started_at=TIMESTAMP,
    ),
    *_LABEL_SCHEMA,
)


class StationLabelsJob(StreamJob):
    """Appends each trip record, enriched with its start station's attributes as of the start time.

    The join is stateless, and Spark's file sink writes every record exactly once. The station
    history is read once, when the job starts.
    """

    name = "station_labels"

    def __init__(self, spark: SparkSession, base_path: str, history: DataFrame):
        super().__init__(spark, base_path)
        self.history = history
        self.output = f"{base_path}/labelled_trips"

    def result(self) -> DataFrame:
        return self.spark.read.schema(LABELLED_TRIPS).parquet(self.output)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lookup_df = self.history.withColumn("is_matched", F.lit(True))
        labelled_df = point_in_time_join(
            stg_trips(stream_df),
            materialize_with_stats(
                lookup_df.select(
                    "station_id", "valid_from", "valid_to", *_LABEL_SCHEMA.names
                )
            ),
            {"start_station_id": "station_id"},
            "started_at",
            {name: name for name in _LABEL_SCHEMA.names},
        )
        output_df = labelled_df.fillna({"is_matched": False}).select(
            LABELLED_TRIPS.names
        )
        return output_df.writeStream.format("parquet").option("path", self.output)
