"""Streaming ingestion of the raw salary table from fetches that may arrive out of order.

A late fetch can supersede a page and make an older crawl the latest non-empty one, so the records
of every page are retained. A micro-batch reads only the crawls it affects, and rebuilds a season
only if it affects the crawl currently loaded for that season or a later one.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.operators.joins import lookup_join
from courtmart.plans.bronze.batches import keep_latest_batches
from courtmart.session import SMALL_ARROW_BATCHES, unless_set
from courtmart.sources import sites
from courtmart.sources.fetches import PAGE_KEY, earliest_per_url
from courtmart.sources.merges import complete_pending, rewrite_partitions
from courtmart.sources.pages import extract_page_rows, site_pages
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table
from courtmart.streaming.jobs import StreamJob, run_stream_into_scratch

LIVE_SALARIES = Table(
    "live",
    "salaries",
    {**schemas.SALARIES.columns, "crawl_date": "date"},
    partition_by=("season",),
)
SALARY_PAGES = Table(
    "live",
    "salary_pages",
    {
        "site": "string",
        "crawl_date": "date",
        "url": "string",
        "fetched_at": "timestamp",
        "page_id": "bigint",
        "records": "array<struct<row_idx: int, cells: array<string>>>",
        "season": "string",
        "batch_id": "bigint",
    },
    partition_by=("crawl_date", "season", "batch_id"),
)


def salary_fetches(fetches: DataFrame) -> DataFrame:
    """Filter fetches to the salary site."""
    return fetches.filter(F.col("site") == sites.SALARIES.site)


def add_fetches(warehouse: Warehouse, fetches: DataFrame, batch_id: int) -> None:
    """Write a batch's pages and rebuild the affected season partitions."""
    new_pages_df = site_pages(fetches, sites.SALARIES).withColumn(
        "batch_id", F.lit(batch_id)
    )
    with unless_set(warehouse.spark, SMALL_ARROW_BATCHES):
        warehouse.overwrite_partitions(SALARY_PAGES, new_pages_df)

    complete_pending(warehouse, LIVE_SALARIES)
    stored_df = warehouse.read(SALARY_PAGES)
    affected_dates = _latest_crawl_dates(
        _get_pages_with_same_key(
            stored_df, stored_df.filter(F.col("batch_id") == batch_id)
        )
    )
    loaded_dates = _latest_crawl_dates(
        warehouse.read(LIVE_SALARIES).filter(F.col("season").isin(list(affected_dates)))
    )
    start_dates = {
        season: loaded_dates.get(season, date.min) for season in affected_dates
    }
    start_dates = {
        season: day
        for season, day in start_dates.items()
        if affected_dates[season] >= day
    }
    if not start_dates:
        return
    pages_df = _get_effective_pages(stored_df, start_dates)
    if (start_dates.keys() & loaded_dates.keys()) - _latest_crawl_dates(
        pages_df
    ).keys():
        pages_df = _get_effective_pages(stored_df, dict.fromkeys(start_dates, date.min))
    latest_df = keep_latest_batches(
        pages_df, LIVE_SALARIES, "crawl_date", rows=F.size("records")
    )
    salaries_df = extract_page_rows(latest_df, sites.SALARIES)
    rewrite_partitions(
        warehouse, LIVE_SALARIES, list(start_dates), lambda existing_df: salaries_df
    )


def _latest_crawl_dates(df: DataFrame) -> dict[str, date]:
    return dict(df.groupBy("season").agg(F.max("crawl_date")).collect())


def _get_effective_pages(
    stored_df: DataFrame, start_dates: Mapping[str, date]
) -> DataFrame:
    """Return deduplicated, non-empty pages for the given seasons since the earliest start date."""
    candidates_df = stored_df.filter(F.col("season").isin(list(start_dates)))
    candidates_df = candidates_df.filter(
        F.col("crawl_date") >= min(start_dates.values()).isoformat()
    )
    earliest_df = earliest_per_url(
        _get_pages_with_same_key(stored_df, candidates_df).drop("records")
    )
    pages_df = lookup_join(
        candidates_df, earliest_df, ["page_id", "batch_id"], "left_semi"
    )
    return write_scratch_table(pages_df.filter(F.size("records") > 0))


def _get_pages_with_same_key(stored_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return stored pages matching ``pages_df`` on URL and crawl, without scanning other crawls."""
    crawl_dates = [day for (day,) in pages_df.select("crawl_date").distinct().collect()]
    pruned_df = stored_df.filter(F.col("crawl_date").isin(crawl_dates))
    return lookup_join(pruned_df, pages_df.select(*PAGE_KEY), PAGE_KEY, "left_semi")


SALARY_PAGES_JOB = StreamJob(
    "stream_salary_pages",
    LIVE_SALARIES,
    schemas.PAGE_FETCHES,
    salary_fetches,
    add_fetches,
)


def stream_salary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in ``data_dir`` and return the raw salary table."""
    return run_stream_into_scratch(spark, data_dir, SALARY_PAGES_JOB).drop("crawl_date")
