"""Models computed directly from an export of the raw tables, without a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.stations import dim_stations, stations_from_trips
from tripmart.operators.joins import semi_join
from tripmart.operators.materialize import Measured, spill_to_parquet
from tripmart.plans.catalog import MODELS
from tripmart.plans.warehouse import create_scratch_warehouse
from tripmart.session import run_concurrently
from tripmart.sources.exports import read_export


class LiveModels:
    """Provides models and raw tables by name, like `Warehouse`, but computes them on demand."""

    def __init__(self, spark: SparkSession, raw_folder: str):
        self.spark = spark
        self._raw_folder = raw_folder
        self._rows: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._rows:
            if model := MODELS.get(name):
                self._rows[name] = model.define(
                    *(self[source] for source in model.inputs)
                )
            else:
                self._rows[name] = read_export(self.spark, self._raw_folder, name)
        return self._rows[name]

    def pin(self, *names: str) -> None:
        """Materialize the given models concurrently to avoid recomputing them on every read."""
        tasks = (lambda df=self[name]: spill_to_parquet(df) for name in names)
        self._rows.update(zip(names, run_concurrently(self.spark, *tasks), strict=True))

    def stations_among(self, station_ids: Measured) -> DataFrame:
        """Compute `dim_stations` for the given station ids only."""
        current_df = semi_join(self["stations_current"], station_ids, "station_id")
        return dim_stations(
            current_df, stations_from_trips(self["trips_deduplicated"], station_ids)
        )

    def published(self, name: str) -> DataFrame:
        """Write one model to a scratch warehouse, enforcing its contract, and read it back."""
        table = create_scratch_warehouse(self.spark).table(name)
        table.overwrite(self[name])
        return table.read()
