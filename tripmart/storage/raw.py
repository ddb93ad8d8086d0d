"""Raw tables, which can be bootstrapped from an existing Parquet export without copying it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.periods import collect_distinct_days
from tripmart.storage.contract import Contract
from tripmart.storage.journal import Record
from tripmart.storage.table import Table, parse_partition_date

RAW_TRIPS = Contract(schemas.RAW_TRIPS, ("_batch_month",), partition_by="_batch_month")
RAW_STATIONS = Contract(
    schemas.RAW_STATIONS, ("_snapshot_date",), partition_by="_snapshot_date"
)

# Placeholder for the write folder of partitions that are still read from the export.
_EXPORT_PREFIX = "export/"


class RawTable(Table):
    """A partitioned table whose historical rows may be stored in an external export.

    The export is read-only. A partition loaded later supersedes the export's rows for that day or
    month.
    """

    def adopt(self, export_path: str) -> None:
        """Register the partitions of the export at `export_path`, skipping those already loaded."""
        partition_col = self.contract.partition_by
        loaded_folders = [
            folder
            for folder in self._folders()
            if not folder.startswith(_EXPORT_PREFIX)
        ]
        loaded_dates = set(map(parse_partition_date, loaded_folders))
        export_dates = collect_distinct_days(
            self.spark.read.schema(self.schema).parquet(export_path), partition_col
        )
        export_folders = [
            f"{_EXPORT_PREFIX}{partition_col}={day}"
            for day in export_dates
            if day not in loaded_dates
        ]
        self._publish(loaded_folders + export_folders, {"export": export_path})

    def _scan(self, folders: list[str]) -> DataFrame:
        loaded_df = super()._scan(
            [folder for folder in folders if not folder.startswith(_EXPORT_PREFIX)]
        )
        export_dates = [
            parse_partition_date(folder)
            for folder in folders
            if folder.startswith(_EXPORT_PREFIX)
        ]
        if not export_dates:
            return loaded_df
        export_df = self.spark.read.schema(self.schema).parquet(self.notes["export"])
        return loaded_df.unionByName(
            export_df.where(F.col(self.contract.partition_by).isin(export_dates))
        )

    def _publish(self, folders: list[str], notes: Record | None) -> None:
        super()._publish(folders, {**self.notes, **(notes or {})})
