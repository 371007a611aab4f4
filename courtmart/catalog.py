"""Registry of jobs, tables and reports, and Spark SQL registration of an existing warehouse."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from courtmart import analysis, models, plans, storage, streaming
from courtmart.analysis.salaries.history import SALARY_HISTORY
from courtmart.functions.values import register_sql_functions
from courtmart.plans.application import ingest
from courtmart.plans.application.events import EVENTS
from courtmart.plans.application.logs import LOGS
from courtmart.plans.bronze.injury_status import INJURY_STATUS
from courtmart.plans.bronze.reloads import PULLED_STATS
from courtmart.plans.build import ALL_JOBS
from courtmart.sources.change_logs import ChangeLog
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.streaming import bursts, late_logs, salary_pages, totals, unique_events

BATCH_JOBS = {job.name: job for job in ALL_JOBS}
STREAM_JOBS = {
    job.name: job
    for job in (
        salary_pages.SALARY_PAGES_JOB,
        totals.TEAM_STATS_JOB,
        totals.CURRENT_SALARY_JOB,
        totals.HOURLY_LOGS_JOB,
        unique_events.EVENTS_JOB,
        bursts.BURSTS_JOB,
        late_logs.watermarked_job(),
    )
}
APPENDED_TABLES = (LOGS, EVENTS, *ingest.TABLES.values())
TABLES = (
    *(job.table for job in (*BATCH_JOBS.values(), *STREAM_JOBS.values())),
    PULLED_STATS,
    INJURY_STATUS,
    SALARY_HISTORY,
    *APPENDED_TABLES,
    ingest.LOADED_BATCHES,
    late_logs.LATE_LOGS,
)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    reports_by_name = {}
    packages = (analysis, models, plans, streaming)
    for module in chain(
        *(pkgutil.walk_packages(p.__path__, f"{p.__name__}.") for p in packages)
    ):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            if function.__module__ != module.name or name.startswith("_"):
                continue
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                reports_by_name[name] = function
    return reports_by_name


def register_warehouse(
    spark: SparkSession, location: str, prefix: str = ""
) -> Warehouse:
    """Register the existing tables at ``location`` and the SQL functions for ``spark.sql``."""
    warehouse = Warehouse(spark, location, prefix)
    for table in filter(warehouse.exists, TABLES):
        warehouse.create(table)
    for job in STREAM_JOBS.values():
        if isinstance(job.target, ChangeLog) and warehouse.exists(job.table):
            job.target.create_view(warehouse)
    for mart in list_sql_marts(warehouse):
        warehouse.create(mart)
    register_sql_functions(spark)
    return warehouse


def list_sql_marts(warehouse: Warehouse) -> list[Table]:
    """List the SQL-defined marts, with schemas inferred from their Parquet files."""
    gold_dir = f"{warehouse.location}/gold"
    declared = {table.name for table in TABLES if table.layer == "gold"}
    return [
        Table(
            "gold",
            name,
            dict(warehouse.spark.read.parquet(f"{gold_dir}/{name}").dtypes),
        )
        for name in storage.list_names(warehouse.spark, gold_dir)
        if name not in declared
        and storage.exists(warehouse.spark, f"{gold_dir}/{name}/_SUCCESS")
    ]
