"""The latest known state of every injury report.

The raw injury table mirrors the site, which drops old reports. This table retains them, and lets a
later crawl fill in the return date of a report that was still open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.session import SMALL_ARROW_BATCHES, unless_set
from courtmart.sources import sites
from courtmart.sources.inputs import read_input
from courtmart.sources.merges import merge_into
from courtmart.sources.pages import extract_page_rows, site_pages
from courtmart.sources.tables import Table, text_columns
from courtmart.sources.warehouse import Warehouse

REPORT_KEY = ("player", "injury", "injured_on")
STATE_COLUMNS = ("team", "returned", "days_missed")

INJURY_STATUS = Table(
    "bronze",
    "injury_status",
    {
        **text_columns(*REPORT_KEY, *STATE_COLUMNS),
        "first_seen": "date",
        "last_seen": "date",
        **schemas.SOURCE_POSITION,
    },
    partition_by=("injury",),
)


def upsert_crawl(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Upsert a crawl's reports into the injury status table. Reports are never deleted.

    The most recently crawled version of a report is kept, so crawls can be replayed or applied out
    of order.
    """
    reports = (
        extract_page_rows(site_pages(fetches, sites.INJURIES), sites.INJURIES)
        .withColumn("first_seen", F.col("crawl_date"))
        .withColumnRenamed("crawl_date", "last_seen")
    )
    with unless_set(warehouse.spark, SMALL_ARROW_BATCHES):
        merge_into(
            warehouse,
            INJURY_STATUS,
            _deduplicate_reports(reports),
            lambda existing, updates: _deduplicate_reports(
                existing.unionByName(updates)
            ),
        )


def upsert_crawls(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Upsert every crawl of the injury site, oldest first."""
    warehouse.create(INJURY_STATUS)
    fetches = fetches.filter(F.col("site") == sites.INJURIES.site)
    for (crawl_date,) in sorted(fetches.select("crawl_date").distinct().collect()):
        upsert_crawl(warehouse, fetches.filter(F.col("crawl_date") == crawl_date))


def injury_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all crawls and return the latest state of every injury report."""
    warehouse = Warehouse.scratch(spark)
    upsert_crawls(warehouse, read_input(spark, data_dir, schemas.PAGE_FETCHES))
    return warehouse.read(INJURY_STATUS).drop(*schemas.SOURCE_POSITION)


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_seen", *schemas.SOURCE_POSITION, *STATE_COLUMNS))
    return (
        reports.groupBy(*REPORT_KEY)
        .agg(F.min("first_seen").alias("first_seen"), latest.alias("latest"))
        .select(*REPORT_KEY, "first_seen", "latest.*")
    )
