"""Base classes for streaming jobs, handling checkpoint locations, triggers and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under its base path.

    The checkpoint is stored alongside the tables, so a job restarted on the same path resumes where
    it stopped. No job uses a watermark: corrections can arrive months late and must not be dropped.
    """

    # Names the checkpoint, so that multiple jobs can write to the same warehouse folder.
    name: str

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.checkpoint = f"{base_path}/_checkpoints/{self.name}"

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or trigger every `interval`, e.g. "5 minutes"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""


class UpsertJob(StreamJob):
    """A job that keeps its state in tables and rewrites the affected partitions per micro-batch.

    This avoids holding unbounded per-trip state in Spark's state store.
    """

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as a restart may replay the batch."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)
