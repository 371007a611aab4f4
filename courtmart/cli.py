"""The command line: build, update, stream into and query a warehouse, or run a single report."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtmart import schemas
from courtmart.analysis.salaries import history
from courtmart.catalog import (
    APPENDED_TABLES,
    BATCH_JOBS,
    STREAM_JOBS,
    register_warehouse,
    reports,
)
from courtmart.plans import updates
from courtmart.plans.application import events, ingest, logs
from courtmart.plans.application.upkeep import compact_tables
from courtmart.plans.bronze.injury_status import upsert_crawls
from courtmart.plans.build import JOBS, build_status, build_warehouse
from courtmart.plans.gold.marts import MartSettings
from courtmart.plans.gold.refresh import apply_pulls
from courtmart.plans.gold.sql_marts import create_mart
from courtmart.plans.silver import lookups
from courtmart.session import build_session
from courtmart.sources.inputs import read_input, read_inputs
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table, temporary_scratch

LOOKUPS = {
    "dossier": lookups.dossiers,
    "salaries": lookups.salary_versions_of,
    "stats": lookups.stat_lines_of,
}
# Maps each target table of ``load`` to its input table and loader function.
LOADS = {
    "logs": (schemas.APP_LOGS, logs.load_logs),
    "user_events": (schemas.USER_EVENTS, events.append_events),
    "injury_status": (schemas.PAGE_FETCHES, upsert_crawls),
}
# Parsers for report parameters, keyed by the type of the parameter's default value.
_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("courtmart").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        options.run(spark, options)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the raw tables, the star schema and the marts."""
    jobs = [job for job in BATCH_JOBS.values() if job.name in options.only] or JOBS
    warehouse = _get_warehouse(spark, options)
    settings = _resolve_mart_settings(warehouse, options)
    build_warehouse(warehouse, options.input, jobs, options.resume, settings)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show which jobs have finished and the row counts of their tables."""
    build_status(_get_warehouse(spark, options)).show(len(JOBS), truncate=False)


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply corrected pulls of stat lines and refresh all downstream tables."""
    apply_pulls(
        _get_warehouse(spark, options),
        read_input(spark, options.input, schemas.STAT_RELOADS),
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new crawls, refresh downstream tables, and show the status of each partition."""
    warehouse = _get_warehouse(spark, options)
    updates.add_crawls(
        warehouse, read_input(spark, options.input, schemas.PAGE_FETCHES)
    )
    _write_or_show(updates.partition_status(warehouse), options)


def _rollover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll over to a new season using updated team and season lists and new stat pulls."""
    warehouse = _get_warehouse(spark, options)
    input_dfs = read_inputs(
        spark, options.input, schemas.CSV_FILES, schemas.STAT_RELOADS
    )
    updates.roll_over_season(
        warehouse, *input_dfs, _resolve_mart_settings(warehouse, options)
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the log table, append to the event table or upsert into the injury status table."""
    source, loader = LOADS[options.table]
    loader(_get_warehouse(spark, options), read_input(spark, options.input, source))


def _merge_salaries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge seasons into the salary history, or reinitialise it if no season is given."""
    warehouse = _get_warehouse(spark, options)
    salaries = read_input(spark, options.input, schemas.SALARIES)
    contracts = write_scratch_table(history.select_primary_contracts(salaries))
    if not options.seasons:
        history.initialise_history(warehouse, contracts)
    for season in sorted(options.seasons):
        history.merge_season(warehouse, season, contracts)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the log deliveries and event batches that have not been loaded yet."""
    warehouse = _get_warehouse(spark, options)
    deliveries = read_input(spark, options.input, schemas.LOG_DELIVERIES)
    user_events = read_input(spark, options.input, schemas.USER_EVENTS)
    batches = ingest.assign_log_batches(deliveries), ingest.assign_event_batches(
        user_events, options.event_prefix
    )
    ingest.ingest(warehouse, *batches)
    _write_or_show(ingest.batch_report(warehouse), options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the log and event tables."""
    warehouse = _get_warehouse(spark, options)
    if tables := {
        table.name: table for table in filter(warehouse.exists, APPENDED_TABLES)
    }:
        _write_or_show(
            compact_tables(warehouse, tables, options.target_mib * 2**20), options
        )


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up a player in a built warehouse; omit the player to list all dossiers."""
    if options.player is None and options.what != "dossier":
        raise SystemExit(f"Name the player whose {options.what} to look up.")
    _write_or_show(
        LOOKUPS[options.what](_get_warehouse(spark, options), options.player), options
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from new files in the input folder."""
    job = STREAM_JOBS[options.job]
    job.start(
        _get_warehouse(spark, options), options.input, options.every
    ).awaitTermination()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement on the warehouse's tables."""
    warehouse = register_warehouse(spark, options.warehouse, options.prefix)
    if options.save_as:
        result = warehouse.read(
            create_mart(warehouse, options.save_as, options.statement)
        )
    else:
        result = spark.sql(options.statement)
    _write_or_show(result, options)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job, analysis or model on an input folder or on a warehouse's raw tables."""
    report = reports()[options.name]
    parameters = inspect.signature(report).parameters
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in parameters:
            raise SystemExit(f"{options.name} has no parameter {name}.")
        default_type = type(parameters[name].default)
        kwargs[name] = _ARGUMENT_PARSERS.get(default_type, str)(raw_value)
    _write_or_show(report(spark, options.input, **kwargs), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _resolve_mart_settings(
    warehouse: Warehouse, options: argparse.Namespace
) -> MartSettings:
    cli_values = {
        field.name: getattr(options, field.name) for field in fields(MartSettings)
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(MartSettings.of(warehouse), **overrides)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, source, display, marts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    warehouse.add_argument(
        "--prefix", default="", help="prefix of its namespaces in the catalog"
    )
    source.add_argument(
        "--input", required=True, help="folder or URI of the input tables"
    )
    display.add_argument("--rows", type=int, default=50, help="how many rows to show")
    display.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )
    for field in fields(MartSettings):
        help_text = f"kept for later runs; at first {field.default}"
        marts.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, help=help_text
        )

    parser = argparse.ArgumentParser(prog="courtmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    build_parser = add_command("build", _build, warehouse, source, marts)
    build_parser.add_argument(
        "--resume", action="store_true", help="skip the jobs that have finished"
    )
    build_parser.add_argument(
        "--only",
        nargs="+",
        default=[],
        choices=BATCH_JOBS,
        metavar="JOB",
        help="%(choices)s",
    )
    add_command("status", _status, warehouse)
    add_command("reload", _reload, warehouse, source)
    add_command("update", _update, warehouse, source, display)
    add_command("rollover", _rollover, warehouse, source, marts)
    add_command("load", _load, warehouse, source).add_argument("table", choices=LOADS)

    merge_parser = add_command("merge-salaries", _merge_salaries, warehouse, source)
    merge_parser.add_argument(
        "seasons", nargs="*", metavar="SEASON", help="a label such as 2024_25"
    )

    ingest_parser = add_command("ingest", _ingest, warehouse, source, display)
    ingest_parser.add_argument(
        "--event-prefix", default="", help="tells deliveries of events apart"
    )

    compact_parser = add_command("compact", _compact, warehouse, display)
    compact_parser.add_argument(
        "--target-mib", type=int, default=128, help="the file size to aim at"
    )

    lookup_parser = add_command("lookup", _lookup, warehouse, display)
    lookup_parser.add_argument("what", choices=LOOKUPS)
    lookup_parser.add_argument("player", nargs="?", help="the exact name")

    stream_parser = add_command("stream", _stream, warehouse, source)
    stream_parser.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help="%(choices)s"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    sql_parser = add_command("sql", _sql, warehouse, display)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--save-as", metavar="MART", help="store the result as this mart"
    )

    report_parser = add_command("report", _report, source, display)
    available_reports = reports()
    report_parser.add_argument(
        "name",
        choices=available_reports,
        metavar="NAME",
        help="one of the reports below",
    )
    report_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    report_parser.epilog = "\n".join(
        f"{name:29}{report.__doc__}" for name, report in available_reports.items()
    )
    return parser
