"""Parquet tables that follow the write-audit-publish pattern.

Overwriting Parquet in place loses the old rows if the job fails, and cannot replace several
partitions atomically. Each write therefore goes to a new folder and is committed by a manifest
that lists the folders making up the table:

    fct_trips/write=w3f9c/_batch_month=2026-03-01/part-00000.parquet
    fct_trips/write=wb71e/_batch_month=2026-04-01/part-00000.parquet
    fct_trips/_published/0000000002.json

Readers see a consistent snapshot, a job can read the table it is overwriting, and a failed or
rejected write leaves the table unchanged. Files are never deleted here; see `Table.unused_folders`.
"""

import uuid
from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.literals import create_literal_df
from tripmart.operators.ranges import repartition_by_range
from tripmart.storage.contract import Contract, ContractViolation, require_same_columns
from tripmart.storage.files import Folder
from tripmart.storage.journal import Journal, Record


class Table:
    """A versioned Parquet table that enforces its contract on write. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str, contract: Contract):
        self.spark = spark
        self.path = path
        self.contract = contract
        self._published = Journal(spark, f"{path}/_published")

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return len(self._published)

    @property
    def notes(self) -> Record:
        """Metadata stored with the latest commit, such as the writer's progress."""
        return self._published.latest().get("notes", {})

    @property
    def schema(self) -> StructType:
        """The stored schema, which may be older than the contract's schema."""
        schema_json = self._published.latest().get("schema")
        return StructType.fromJson(schema_json) if schema_json else self.contract.schema

    def partitions(self, since: date | None = None) -> list[date]:
        """Return the non-empty partitions in ascending order, without scanning data."""
        return sorted(
            day for day in self.partition_folders() if since is None or day >= since
        )

    def partition_folders(self) -> dict[date, str]:
        """Map each partition to its folder, which changes if and only if it is rewritten."""
        return {parse_partition_date(folder): folder for folder in self._folders()}

    def high_water_mark(self) -> date | None:
        """Return the latest non-empty partition, if any."""
        return max(self.partitions(), default=None)

    def read(self) -> DataFrame:
        """Read the published rows. The result is empty if the table does not exist yet."""
        return self._scan(self._folders())

    def read_partitions(self, partitions: Iterable[date]) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        folders = self.partition_folders()
        return self._scan(
            [folders[day] for day in sorted(set(partitions)) if day in folders]
        )

    def overwrite(
        self, df: DataFrame, notes: Record | None = None, rebalance: bool = True
    ) -> int:
        """Overwrite the whole table and return the number of rows written.

        With `rebalance=False`, each task writes one file per table partition in its data.
        """
        folders, row_count = self._write(df, rebalance)
        self._publish(folders, notes)
        return row_count

    def replace_partitions(
        self,
        df: DataFrame,
        clear: Collection[date] = (),
        notes: Record | None = None,
        rebalance: bool = True,
        audit: Callable[[DataFrame], Collection[date]] | None = None,
    ) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Partitions in `clear` are replaced even if `df` has no rows for them. The write is rejected
        if the columns do not match the stored schema. Pass `rebalance=False` to avoid a shuffle
        when `df` is already grouped by partition. The `audit` callback receives the written rows
        and returns the partitions to publish; the rest stay unchanged unless listed in `clear`.
        """
        require_same_columns(df.schema, self.schema)
        folders, row_count = self._write(df, rebalance)
        if audit:
            approved = audit(self._scan(folders))
            folders = [
                folder for folder in folders if parse_partition_date(folder) in approved
            ]
            if not folders and not clear:
                return row_count
        replaced = {*clear, *map(parse_partition_date, folders)}
        retained = [
            folder
            for day, folder in self.partition_folders().items()
            if day not in replaced
        ]
        self._publish(retained + folders, notes)
        return row_count

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by superseded, rejected or failed writes.

        A retention job may delete them once all earlier readers and writers have finished.
        """
        referenced = set(self._folders())
        partitioned_write_dirs = {
            folder.split("/")[0] for folder in referenced if "/" in folder
        }
        unused = []
        for write_dir in Folder(self.spark, self.path).names():
            if write_dir in partitioned_write_dirs:
                unused += [
                    folder
                    for folder in self._partitions_in(write_dir)
                    if folder not in referenced
                ]
            elif write_dir.startswith("write=") and write_dir not in referenced:
                unused.append(write_dir)
        return [f"{self.path}/{folder}" for folder in unused]

    def _folders(self) -> list[str]:
        return self._published.latest().get("folders", [])

    def _partitions_in(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        prefix = f"{self.contract.partition_by}="
        return [f"{write_dir}/{name}" for name in names if name.startswith(prefix)]

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self.schema
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            schema.names
        )

    def _write(self, df: DataFrame, rebalance: bool) -> tuple[list[str], int]:
        """Write `df` to a new folder, collecting row and non-null counts in the same pass."""
        contract = self.contract
        require_same_columns(df.schema, contract.schema)
        partition_cols = [contract.partition_by] if contract.partition_by else []
        layout_cols = [*partition_cols, *contract.cluster_by]

        df = df.select(contract.schema.names)
        if contract.cluster_by:
            df = repartition_by_range(df, layout_cols)
        elif partition_cols and rebalance:
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        non_null_counts = (
            F.count(col_name).alias(col_name) for col_name in contract.not_null
        )
        df = df.observe(observation, F.count("*").alias("_rows"), *non_null_counts)
        if layout_cols or contract.sort_by:
            df = df.sortWithinPartitions(*layout_cols, *contract.sort_by)

        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.path}/{write_dir}",
            partitionBy=partition_cols or None,
            compression="zstd",
        )
        counts = observation.get
        for col_name in contract.not_null:
            if counts[col_name] < counts["_rows"]:
                raise ContractViolation("null_value", col_name)
        return (
            self._partitions_in(write_dir) if partition_cols else [write_dir]
        ), counts["_rows"]

    def _publish(self, folders: list[str], notes: Record | None) -> None:
        schema = self.contract.schema.jsonValue()
        self._published.append(
            {"folders": folders, "notes": notes or {}, "schema": schema}
        )


def parse_partition_date(folder: str) -> date:
    """Parse the date from a partition folder name."""
    return date.fromisoformat(folder.rpartition("=")[2])
