"""Build, update and query a bike-share warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.clock import NETWORK_ZONE
from tripmart.operators.combine import union_all
from tripmart.plans import jobs
from tripmart.plans.build import BuildFailed
from tripmart.plans.catalog import MODELS
from tripmart.plans.warehouse import Warehouse
from tripmart.quality import freshness, suite
from tripmart.queries import QUERIES
from tripmart.session import start_session
from tripmart.sources.landing import stream_landed
from tripmart.streaming.landed import StationFeedsJob, TripFilesJob

# A command returns True on success.
Command = Callable[[SparkSession, argparse.Namespace], bool]

_FOLDERS = {
    "raw": "folder with raw_trips.parquet and raw_stations.parquet",
    "landing": "folder in which trip files, archives and station feeds land",
    "warehouse": "folder of the warehouse's tables",
}
_STREAMS = {"trip_csv_files": TripFilesJob, "station_feeds": StationFeedsJob}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status for a scheduler."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        return (
            0
            if options.command(start_session(f"tripmart {options.name}"), options)
            else 1
        )
    except BuildFailed as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 1


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build all models from the raw tables."""
    jobs.build_warehouse(spark, options.raw, options.warehouse, options.gated)
    return True


def _monthly(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load newly published months of trips and update all models."""
    today = options.today or datetime.now(ZoneInfo(NETWORK_ZONE)).date()
    folders = (options.landing, options.warehouse)
    report = jobs.run_monthly_trips(
        spark, *folders, today, options.first_month, options.gated
    )
    return not report.rejected


def _daily(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load new station feeds and update the station history."""
    folders = (options.landing, options.warehouse)
    report = jobs.run_daily_stations(spark, *folders, options.refetch, options.gated)
    return report.rejected.keys() <= report.loaded.keys()


def _reload(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Replace republished months and rebuild the trip tables."""
    return not jobs.reload_months(spark, options.landing, options.warehouse).rejected


def _deploy(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild changed models and everything downstream of them."""
    release_args = (options.release, options.models)
    jobs.deploy(
        spark, options.warehouse, *release_args, options.full_refresh, options.gated
    )
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest trip files or station feeds as they land."""
    job = _STREAMS[options.kind](spark, options.warehouse)
    job.start(
        stream_landed(spark, options.landing, options.kind), options.every
    ).awaitTermination()
    return True


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run all data checks and list those that fail."""
    results = suite.run_checks(
        suite.ALL_CHECKS, Warehouse(spark, options.warehouse)
    ).collect()
    failed_checks = sorted(result for result in results if result.failures_cnt)
    for model, check, column, failure_count in failed_checks:
        print(f"{model}: {check}({column}) has {failure_count} failures")
    print(f"{len(results) - len(failed_checks)} of {len(results)} checks pass")
    return not failed_checks


def _freshness(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check the freshness of each source's latest load."""
    warehouse = Warehouse(spark, options.warehouse)
    now = datetime.now(UTC)
    results = union_all(
        freshness.check_source_freshness(
            warehouse[name], name, warn_after, error_after, [now]
        )
        for name, (warn_after, error_after) in freshness.FRESHNESS_THRESHOLDS.items()
    ).collect()
    for result in results:
        print(
            f"{result.source_name}: {result.status}, last loaded at {result.last_loaded_at}"
        )
    return all(result.status != "error" for result in results)


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a Spark SQL statement on the warehouse's models."""
    Warehouse(spark, options.warehouse).register_views()
    return _output_result(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a predefined query on a data folder."""
    return _output_result(QUERIES[options.query](spark, options.data), options.output)


def _format_query_list() -> str:
    return "\n".join(f"  {name:32}{query.__doc__}" for name, query in QUERIES.items())


def _output_result(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
    return True


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Command, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDERS[folder])
        return subparser

    build = add_command("build", _build, "raw", "warehouse")
    monthly = add_command("monthly", _monthly, "landing", "warehouse")
    monthly.add_argument(
        "--today", type=date.fromisoformat, help="the calendar ends a year later"
    )
    monthly.add_argument(
        "--first-month", type=_parse_month, help="where an empty warehouse starts"
    )
    daily = add_command("daily", _daily, "landing", "warehouse")
    daily.add_argument(
        "--refetch", action="store_true", help="load the last day again too"
    )
    add_command("reload", _reload, "landing", "warehouse")
    deploy = add_command("deploy", _deploy, "warehouse")
    deploy.add_argument("release", help="a name for the change, such as its commit id")
    deploy.add_argument("models", nargs="+", choices=MODELS, metavar="model")
    deploy.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all batches"
    )
    for job_parser in (build, monthly, daily, deploy):
        job_parser.add_argument(
            "--gated", action="store_true", help="stop below failing checks"
        )
    stream = add_command("stream", _stream, "landing", "warehouse")
    stream.add_argument("kind", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running and look this often, e.g. '5 minutes'"
    )
    add_command("check", _check, "warehouse")
    add_command("freshness", _freshness, "warehouse")
    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement")
    query = add_command("query", _query)
    query.epilog, query.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    query.add_argument(
        "data", help="folder with the raw tables or deliveries that it reads"
    )
    for query_parser in (sql, query):
        query_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser
