"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.monitoring.tasks import get_recent_runs
from skyledger.operators.date_ranges import DateRange
from skyledger.operators.flatten import FIELDS
from skyledger.plans import exports, extract, nightly, repairs, setup, silver, summary
from skyledger.plans.dashboard import refresh_dashboard
from skyledger.plans.run_log import Outcome
from skyledger.quality.rules import check_rules, violations_table
from skyledger.registry import QUERIES
from skyledger.reports.raw import parse_landed_documents
from skyledger.schemas import EXTRACT_CONFIGS, HOUR_KEY, READING_KEY, SILVER
from skyledger.session import build_session, local_now
from skyledger.sources.api import HistoryApi
from skyledger.sources.folders import batched_listing
from skyledger.sources.landing import LandingFolder
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import live_tables
from skyledger.streaming.loads import run_load_streams
from skyledger.streaming.runner import StreamSettings

API_KEY_VARIABLE = "SKYLEDGER_API_KEY"

# Maps each live table to the streaming query that maintains it.
_LIVE_TABLES = {
    "country_overview": live_tables.stream_country_overview,
    "day_temperatures": live_tables.stream_day_temperatures,
    "latest_readings": live_tables.stream_latest_readings,
    "api_error_rates": live_tables.stream_error_rates,
}

# argparse settings for each command parameter.
_OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the tables"},
    "landing": {"required": True, "help": "root folder of the landed files"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the scheduled time of the run; now by default",
    },
    "start": {"type": date.fromisoformat, "help": "first date, included"},
    "end": {"type": date.fromisoformat, "help": "last date, included"},
    "configs": {"required": True, "help": "Parquet table of the configured extracts"},
    "url": {
        "required": True,
        "help": f"the API's history endpoint; its key is read from ${API_KEY_VARIABLE}",
    },
    "connections": {
        "type": int,
        "default": HistoryApi.connections,
        "help": "requests under way at a time",
    },
    "refetch": {
        "action": "store_true",
        "help": "also fetch dates that have a file already",
    },
    "by_location": {
        "action": "store_true",
        "help": "merge by location, date and hour, not by date and hour alone",
    },
    "reload_changed": {
        "action": "store_true",
        "help": "also load files rewritten since their last load",
    },
    "line_delimited": {"action": "store_true", "help": "read one document per line"},
    "strict": {
        "action": "store_true",
        "help": "fail on a malformed file or an unreadable value",
    },
    "interval": {
        "help": 'keep running with this trigger, such as "1 minute"; by default stop when idle'
    },
    "fields": {
        "required": True,
        "nargs": "+",
        "choices": [name for name in FIELDS if name not in SILVER.names],
    },
    "table": {"required": True, "choices": list(_LIVE_TABLES)},
    "file": {"required": True, "help": "path below the landing folder"},
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the queries command",
    },
    "snapshot": {
        "required": True,
        "help": "root folder of a warehouse, or a folder of exported Parquet tables",
    },
    "output": {
        "help": "new folder for the whole result as Parquet; by default its first rows are printed"
    },
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[arguments.pop("command")]
    with scratch_scope():
        command(**_resolve_arguments(arguments, command))


def _command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand, using its docstring as help text and its parameters as options."""
    _COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


@_command
def _setup(warehouse: Warehouse) -> None:
    """Create empty bronze and silver tables and register them in the catalog."""
    setup.create_warehouse(warehouse)


@_command
def _extract(
    landing: LandingFolder,
    warehouse: Warehouse,
    configs: str,
    url: str,
    start: date | None,
    end: date | None,
    connections: int,
    refetch: bool,
) -> None:
    """Fetch and land the documents due for a date range (today by default)."""
    if not os.environ.get(API_KEY_VARIABLE):
        raise SystemExit(f"set {API_KEY_VARIABLE} to the API's key")
    spark = warehouse.spark
    api = HistoryApi(url, os.environ[API_KEY_VARIABLE], connections=connections)
    end = end or local_now(spark).date()
    configs_df = spark.read.schema(EXTRACT_CONFIGS).parquet(configs)
    calls_df = extract.fetch_due(
        api,
        configs_df,
        landing,
        warehouse,
        DateRange(start or end, end),
        refetch=refetch,
    )
    n_calls, n_landed = calls_df.selectExpr("count(*)", "count_if(landed)").first()
    print(f"{n_landed} of {n_calls} extracts landed")
    if n_landed < n_calls:
        raise SystemExit(
            f"some calls failed; their attempts are in {warehouse.response_log.root}"
        )


@_command
def _load(
    landing: LandingFolder,
    warehouse: Warehouse,
    run_time: datetime,
    by_location: bool,
    reload_changed: bool,
    line_delimited: bool,
    strict: bool,
) -> None:
    """Run the nightly load: new files into bronze, then pending documents into silver."""
    options = {
        "reload_changed": reload_changed,
        "line_delimited": line_delimited,
        "strict": strict,
    }
    _print_outcomes(
        nightly.run_nightly_load(
            landing, warehouse, run_time, _get_merge_key(by_location), **options
        )
    )


@_command
def _stream(
    landing: LandingFolder,
    warehouse: Warehouse,
    by_location: bool,
    interval: str | None,
) -> None:
    """Run the bronze and silver loads as streaming queries."""
    run_load_streams(landing, warehouse, _get_merge_key(by_location), interval)


@_command
def _follow(warehouse: Warehouse, table: str, interval: str | None) -> None:
    """Run the streaming query that maintains a live table."""
    with batched_listing(warehouse.spark):
        _LIVE_TABLES[table](
            warehouse, StreamSettings(warehouse.checkpoint(table), interval)
        ).awaitTermination()


@_command
def _reload(
    landing: LandingFolder, warehouse: Warehouse, run_time: datetime, by_location: bool
) -> None:
    """Truncate bronze and silver, then reload the entire landing folder."""
    _print_outcomes(
        nightly.reset_and_reload(
            landing, warehouse, run_time, _get_merge_key(by_location)
        )
    )


@_command
def _rebuild(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild silver from the full bronze table."""
    print(f"{silver.rebuild_silver(warehouse, run_time)} rows")


@_command
def _upsert(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert pending readings into silver so that re-sent readings replace existing rows."""
    repairs.upsert_pending(warehouse, run_time)


@_command
def _reprocess(
    warehouse: Warehouse, run_time: datetime, start: date | None, end: date | None
) -> None:
    """Overwrite each location-day in a date range with its latest version from bronze."""
    repairs.reprocess_dates(warehouse, DateRange(start, end), run_time)


@_command
def _deduplicate(warehouse: Warehouse) -> None:
    """Deduplicate silver, keeping the first write of each reading."""
    repairs.deduplicate(warehouse)


@_command
def _add_fields(warehouse: Warehouse, fields: list[str]) -> None:
    """Add fields to the silver schema and backfill them from bronze."""
    repairs.add_fields(warehouse, fields)


@_command
def _compact(warehouse: Warehouse) -> None:
    """Compact silver date partitions that contain multiple files."""
    repairs.compact(warehouse)


@_command
def _catalog(warehouse: Warehouse) -> None:
    """Register an existing warehouse's bronze and silver tables in a catalog that lacks them."""
    warehouse.bronze.register()
    warehouse.silver.register()


@_command
def _check(warehouse: Warehouse, output: str | None) -> None:
    """Quarantine invalid API responses and silver rows that fail a quality rule, and count the rule violations."""
    extract.validate_responses(
        warehouse.response_log.read(), warehouse.quarantined_responses
    )
    _write_or_show(
        check_rules(warehouse.silver.read(), violations_table(warehouse)), output
    )


@_command
def _summarize(warehouse: Warehouse) -> None:
    """Refresh the daily summary table for each city."""
    summary.refresh_daily_summary(warehouse)


@_command
def _dashboard(warehouse: Warehouse, start: date | None, end: date | None) -> None:
    """Publish the dashboard datasets for a date range and print the headline metrics."""
    datasets = refresh_dashboard(
        warehouse.silver.read(), warehouse, DateRange(start, end)
    )
    datasets["headline"].show(vertical=True)


@_command
def _export(warehouse: Warehouse, start: date | None, end: date | None) -> None:
    """Export silver as nested daily JSON documents."""
    exports.export_documents(warehouse.silver.read(), warehouse, DateRange(start, end))


@_command
def _bundle(landing: LandingFolder, warehouse: Warehouse, run_time: datetime) -> None:
    """Bundle the landed files into a few JSON Lines files per date."""
    exports.bundle_files(landing.read(), warehouse, run_time)


@_command
def _history(warehouse: Warehouse, run_time: datetime, output: str | None) -> None:
    """List load runs from the last seven days, newest first."""
    _write_or_show(get_recent_runs(warehouse.run_history(), run_time), output)


@_command
def _show_file(landing: LandingFolder, file: str, output: str | None) -> None:
    """Preview the documents in a landed file without ingesting it."""
    _write_or_show(parse_landed_documents(landing.read_one(file)), output)


@_command
def _query(spark: SparkSession, name: str, snapshot: str, output: str | None) -> None:
    """Run a named read-only query against a warehouse or an export."""
    _write_or_show(QUERIES[name](spark, snapshot), output)


@_command
def _queries() -> None:
    """List the named queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:30}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run the jobs of a weather-history warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters:
            if parameter != "spark":
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
            if parameter == "warehouse":
                subparser.add_argument(
                    "--prefix",
                    default="",
                    help="goes before its namespaces in the catalog",
                )
    return parser


def _resolve_arguments(arguments: dict, command: Callable[..., None]) -> dict:
    """Build the command's keyword arguments, converting paths to objects. Spark starts only if it is needed."""
    builders = {
        "spark": lambda _: build_session(),
        "warehouse": lambda root: Warehouse(
            build_session(), root, prefix=arguments["prefix"]
        ),
        "landing": lambda root: LandingFolder(build_session(), root),
        "run_time": lambda run_time: run_time or local_now(build_session()),
    }
    return {
        name: (
            builders[name](arguments.get(name)) if name in builders else arguments[name]
        )
        for name in inspect.signature(command).parameters
    }


def _get_merge_key(by_location: bool) -> Sequence[str]:
    return READING_KEY if by_location else HOUR_KEY


def _print_outcomes(outcomes: dict[str, Outcome]) -> None:
    for task_name, outcome in outcomes.items():
        print(
            f"{task_name}: {outcome.run_state}, {outcome.rows_in} in, {outcome.rows_out} out"
        )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
