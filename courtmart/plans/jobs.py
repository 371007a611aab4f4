"""Job definition and scheduling. Each job writes one table and shares data only through tables."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from courtmart import schemas
from courtmart.session import SMALL_ARROW_BATCHES, unless_set
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A step that applies ``compute`` to the tables in ``reads`` and writes to ``table``."""

    name: str
    table: Table
    reads: tuple[Table, ...]
    compute: Callable[..., DataFrame]
    write: Callable[[Warehouse, Table, DataFrame], None] = Warehouse.replace

    def run(self, warehouse: Warehouse) -> None:
        """Run this job on the currently stored tables, without running its dependencies."""
        logger.info("%s: started", self.name)
        with unless_set(warehouse.spark, SMALL_ARROW_BATCHES):
            self.write(
                warehouse, self.table, self.compute(*map(warehouse.read, self.reads))
            )
        logger.info("%s: wrote %s", self.name, self.table)


def run_jobs(
    warehouse: Warehouse,
    jobs: Sequence[Job],
    on_finished: Callable[[Job], None] = lambda job: None,
) -> None:
    """Run jobs in dependency order, with independent jobs running concurrently.

    If a job fails, its downstream jobs are skipped and the error is raised once the others finish.
    """

    def run_job(job: Job, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        job.run(warehouse)
        on_finished(job)

    jobs_by_table = {job.table: job for job in jobs}
    table_order = TopologicalSorter(
        {job.table: job.reads for job in jobs}
    ).static_order()
    futures: dict[Table, Future] = {}
    # Jobs share the session, so set the Arrow batch limit for the whole run. Otherwise a job that
    # finishes would unset it for those still running.
    arrow_batch_limit = unless_set(warehouse.spark, SMALL_ARROW_BATCHES)
    with arrow_batch_limit, ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        for job in filter(None, map(jobs_by_table.get, table_order)):
            upstream_futures = [
                futures[table] for table in job.reads if table in futures
            ]
            # Wrap once per job so that each thread gets its own Spark local properties.
            target = inheritable_thread_target(warehouse.spark)(run_job)
            futures[job.table] = pool.submit(
                copy_context().run, target, job, upstream_futures
            )
    for future in futures.values():
        future.result()


def upstream_of(tables: Sequence[Table], jobs: Sequence[Job]) -> list[Job]:
    """Return the jobs required to build ``tables``. ``jobs`` must be in dependency order."""
    required_tables = set(tables)
    for job in reversed(jobs):
        if job.table in required_tables:
            required_tables.update(job.reads)
    return [job for job in jobs if job.table in required_tables]


def downstream_of(tables: Sequence[Table], jobs: Sequence[Job]) -> list[Job]:
    """Return the jobs to rerun when ``tables`` change. ``jobs`` must be in dependency order."""
    changed_tables, stale_jobs = set(tables), []
    for job in jobs:
        if changed_tables.intersection(job.reads):
            changed_tables.add(job.table)
            stale_jobs.append(job)
    return stale_jobs


def run_standalone(spark: SparkSession, data_dir: str, job: Job) -> DataFrame:
    """Run a job on the tables in ``data_dir`` in a scratch warehouse and return its output."""
    warehouse = Warehouse.scratch(spark).mount(data_dir, *job.reads)
    job.run(warehouse)
    return warehouse.read(job.table)


def build_from_raw(
    spark: SparkSession, data_dir: str, jobs: Sequence[Job], *tables: Table
) -> Warehouse:
    """Build ``tables`` in a scratch warehouse from the raw tables in ``data_dir``."""
    warehouse = Warehouse.scratch(spark).mount(data_dir, *schemas.RAW_TABLES)
    run_jobs(warehouse, upstream_of(tables, jobs))
    return warehouse
