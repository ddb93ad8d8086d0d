"""Materialization of intermediate results to storage that survives executor loss."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tripmart.storage.scratch import new_scratch_path, ensure_checkpoint_dir

# Config key and default for the maximum size of a broadcast result, in bytes.
BROADCAST_LIMIT_SETTING = "spark.tripmart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Covers a row's null bitmap and its entry in the join's hash table.
_ROW_OVERHEAD_BYTES = 40


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    count: int
    fits_broadcast: bool
    metrics: dict[str, Any]

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter rows. The measured count and size remain upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spill_to_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to scratch Parquet files partitioned by `partition_by` and read it back.

    This costs slightly more than `checkpoint`, but enables column pruning and gives the optimizer
    the actual size. A checkpoint keeps the original size estimate, which iterative self-joins
    would square on every iteration.
    """
    path = new_scratch_path(rows.sparkSession, "spill")
    rows.write.parquet(path, partitionBy=partition_by or None, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_stats(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> Measured:
    """Materialize a DataFrame, collecting its row count, size and `metrics` in the same pass.

    Columns must be atomic types or numeric arrays.
    """
    observation = Observation()
    aggregates = {
        "_count": F.count("*"),
        "_bytes": F.sum(_estimate_row_bytes(rows)),
        **metrics,
    }
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    stats = dict(observation.get)
    limit_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return Measured(
        materialized_df,
        stats.pop("_count"),
        (stats.pop("_bytes") or 0) <= limit_bytes,
        stats,
    )


def prevent_filter_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Stop downstream filters from recomputing an expensive column, without materializing it.

    The optimizer pushes a filter below a projection by inlining the column's full expression into
    each predicate. It cannot do that with a generator's output.
    """
    return rows.withColumn(column, F.explode(F.array(column)))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's broadcast size: overhead, 8 bytes per column and variable-length data."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.schema)).cast("long")
    for field in rows.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes += 16 + 9 * F.coalesce(F.array_size(field.name), F.lit(0)).cast(
                "long"
            )
        elif not isinstance(data_type, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
    return row_bytes
