"""Incremental loads of fetched pages into the raw tables.

A crawl overwrites only the partitions (seasons or injury types) for which it yields rows, so a
failed or empty refetch never deletes data and loads are idempotent. An older crawl never
overwrites a newer crawl or correction, and a crawl is reprocessed only if it has new fetches.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.plans.bronze.batches import (
    LoadLog,
    partition_filter,
    keep_latest_batches,
    log_batch,
)
from courtmart.plans.jobs import Job, run_standalone
from courtmart.session import SMALL_ARROW_BATCHES, unless_set
from courtmart.sources import sites
from courtmart.sources.pages import extract_page_rows, site_pages
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import checkpoint

EPOCH = date(1970, 1, 1)


def get_latest_crawl_rows(fetches: DataFrame, layout: sites.Layout) -> DataFrame:
    """Return the rows of the latest non-empty crawl for each partition of a site's table."""
    pages = _materialize_pages(fetches, layout)
    latest = keep_latest_batches(
        pages, layout.table, "crawl_date", rows=F.size("records")
    )
    return extract_page_rows(latest, layout).drop("crawl_date")


def load_crawls(
    warehouse: Warehouse, table: Table, fetches: DataFrame, layout: sites.Layout
) -> None:
    """Overwrite the partitions whose latest non-empty crawl is new or has new fetches.

    ``fetches`` must include all fetches to date for each crawl it contains. Unchanged crawls are
    filtered out at the scan.
    """
    warehouse.create(table)
    log = LoadLog(warehouse, table)
    crawl_sizes = dict(
        fetches.groupBy("crawl_date").agg(F.count_distinct("page_id")).collect()
    )
    pending = {
        day: n
        for day, n in crawl_sizes.items()
        if n > log.seen.get(_to_epoch_micros(day), 0)
    }
    _write_latest_crawls(warehouse, log, fetches, pending, layout)

    # A late-arriving fetch can supersede the only page with records; fall back to an older crawl.
    new_sizes = {_to_epoch_micros(day): n for day, n in pending.items()}
    stale = [
        p
        for p, batch in log.holds.items()
        if 0 < batch.size < new_sizes.get(batch.as_of, 0)
    ]
    for partition in stale:
        warehouse.empty_partition(table, dict(zip(table.partition_by, partition)))
        del log.holds[partition]
    if stale:
        _write_latest_crawls(warehouse, log, fetches, crawl_sizes, layout)
        log.seen.clear()
    log.seen |= new_sizes
    log.save()


def _write_latest_crawls(
    warehouse: Warehouse,
    log: LoadLog,
    fetches: DataFrame,
    crawl_sizes: dict[date, int],
    layout: sites.Layout,
) -> None:
    """Register the crawls in the load log, oldest first, and write each partition once."""
    if not crawl_sizes:
        return
    table, selected = layout.table, {}
    pages = _materialize_pages(
        fetches.filter(F.col("crawl_date").isin(list(crawl_sizes))), layout
    )
    row_counts = pages.groupBy("crawl_date", *table.partition_by).agg(
        F.sum(F.size("records"))
    )
    for day, *partition, count in sorted(row_counts.collect()):
        if loaded := count > 0 and log.offer(
            tuple(partition), _to_epoch_micros(day), crawl_sizes[day]
        ):
            selected[tuple(partition)] = (*partition, day.isoformat())
        log_batch(table, partition, day, count, loaded)
    dated_pages = pages.withColumn("day", F.col("crawl_date").cast("string"))
    latest = dated_pages.filter(
        partition_filter([*table.partition_by, "day"], selected.values())
    )
    warehouse.overwrite_partitions(table, extract_page_rows(latest, layout))


def _materialize_pages(fetches: DataFrame, layout: sites.Layout) -> DataFrame:
    """Parse the site's pages in small Arrow batches and checkpoint them to avoid reparsing."""
    with unless_set(fetches.sparkSession, SMALL_ARROW_BATCHES):
        return checkpoint(site_pages(fetches, layout))


def _to_epoch_micros(day: date) -> int:
    return (day - EPOCH) // timedelta(microseconds=1)


def _make_load_job(layout: sites.Layout) -> Job:
    return Job(
        f"bronze_{layout.site}_load",
        layout.table,
        (schemas.PAGE_FETCHES,),
        lambda fetches: fetches.filter(F.col("site") == layout.site),
        partial(load_crawls, layout=layout),
    )


AWARDS_LOAD = _make_load_job(sites.AWARDS)
SALARIES_LOAD = _make_load_job(sites.SALARIES)
INJURIES_LOAD = _make_load_job(sites.INJURIES)
STATS_LOAD = _make_load_job(sites.STATS)
PAYROLL_LOAD = _make_load_job(sites.PAYROLL)

# The older salary site feeds no dimension, so it is not part of the standard build.
JOBS = (AWARDS_LOAD, SALARIES_LOAD, INJURIES_LOAD, STATS_LOAD)


def bronze_awards_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw award table from the award pages, partitioned by season."""
    return run_standalone(spark, data_dir, AWARDS_LOAD)


def bronze_salaries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw salary table from the paginated salary lists, partitioned by season."""
    return run_standalone(spark, data_dir, SALARIES_LOAD)


def bronze_injuries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw injury table, partitioned by injury type."""
    return run_standalone(spark, data_dir, INJURIES_LOAD)


def bronze_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw stat lines from the pages' split tables, partitioned by season and phase."""
    return run_standalone(spark, data_dir, STATS_LOAD)


def bronze_payroll_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw payroll table from the older salary site, partitioned by season."""
    return run_standalone(spark, data_dir, PAYROLL_LOAD)
