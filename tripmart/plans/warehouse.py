"""Access to a warehouse folder: raw tables, materialized models and run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.combine import union_all
from tripmart.plans.catalog import MODELS
from tripmart.plans.loads import REJECTED_FEEDS_CONTRACT
from tripmart.storage.journal import Journal
from tripmart.storage.raw import RAW_STATIONS, RAW_TRIPS, RawTable
from tripmart.storage.scratch import new_scratch_path
from tripmart.storage.table import Table

RAW_CONTRACTS = {"raw_trips": RAW_TRIPS, "raw_stations": RAW_STATIONS}


class Warehouse:
    """Provides models and raw tables by name, e.g. `warehouse["fct_trips"]`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        if name in RAW_CONTRACTS:
            return self.raw_table(name).read()
        model = MODELS[name]
        if model.contract:
            return self.table(name).read()
        return model.define(*(self[source] for source in model.inputs))

    def raw_table(self, name: str) -> RawTable:
        """Return the `raw_trips` or `raw_stations` table."""
        return RawTable(self.spark, f"{self.folder}/{name}", RAW_CONTRACTS[name])

    def table(self, name: str) -> Table:
        """Return the table of a materialized model."""
        return Table(self.spark, f"{self.folder}/{name}", MODELS[name].contract)

    def rejected_feeds(self) -> Table:
        """Return the table of feed documents that failed to parse."""
        return Table(
            self.spark, f"{self.folder}/rejected_feeds", REJECTED_FEEDS_CONTRACT
        )

    def journal(self, name: str) -> Journal:
        """Return the journal that tracks state for the given run type."""
        return Journal(self.spark, f"{self.folder}/_runs/{name}")

    def refresh(self, name: str, full_refresh: bool = False) -> None:
        """Refresh one model from its currently stored inputs. This is a no-op for views."""
        model = MODELS[name]
        if not model.contract:
            return
        table = self.table(name)
        input_dfs = [self[source] for source in model.inputs]
        if model.keeps_history:
            model.advance(table, *input_dfs)
        elif model.advance:
            model.advance(table, *input_dfs, full_refresh=full_refresh)
        else:
            table.overwrite(model.define(*input_dfs))

    def has_unbuilt_load(self, raw_name: str) -> bool:
        """Return whether the raw table has changed since the models were last built from it."""
        built_version = self.journal(raw_name).latest().get("built_version", 0)
        return self.raw_table(raw_name).version != built_version

    def mark_built(self, raw_name: str) -> None:
        """Record that all models are up to date with the raw table's current version."""
        self.journal(raw_name).append(
            {"built_version": self.raw_table(raw_name).version}
        )

    def inventory(self) -> DataFrame:
        """Return each model's name, whether it is materialized, and its published row count."""
        return union_all(
            self[name].select(
                F.lit(name).alias("model_name"),
                F.lit(model.contract is not None).alias("is_stored"),
                F.count("*").alias("rows_cnt"),
            )
            for name, model in MODELS.items()
        )

    def register_views(self) -> None:
        """Register the currently published version of each raw table and model as a temp view."""
        for name in (*RAW_CONTRACTS, *MODELS):
            self[name].createOrReplaceTempView(name)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
