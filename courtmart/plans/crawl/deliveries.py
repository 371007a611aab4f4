"""The crawler's fetch results and pending URLs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.plans.crawl import discovery
from courtmart.sources.fetches import PAGE_KEY, get_fetch_outcomes, unwrap_envelope
from courtmart.sources.inputs import read_input, read_inputs, spread


def summarize_fetch_attempts(fetches: DataFrame) -> DataFrame:
    """Return attempt and failure counts per URL and crawl, with the first fetched page, if any."""
    page = F.when(
        F.isnotnull("html"), F.struct("fetched_at", "page_id", "menu_text", "html")
    )
    return (
        unwrap_envelope(spread(fetches))
        .groupBy(*PAGE_KEY, "page_id")
        .agg(F.min(page).alias("page"))
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.isnull("page")).alias("failures"),
            F.min("page").alias("page"),
        )
        .select(
            *PAGE_KEY,
            "attempts",
            "failures",
            "page.page_id",
            "page.menu_text",
            "page.html"
        )
    )


def get_discovered_urls(index_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the distinct ``(site, target_url)`` pairs found in menus and pagination controls."""
    url_dfs = [
        discovery.extract_season_urls(index_pages),
        discovery.extract_stat_periods(index_pages).withColumn("site", F.lit("stats")),
        discovery.extract_injury_links(index_pages).withColumn(
            "site", F.lit("injuries")
        ),
        discovery.extract_payroll_links(index_pages).withColumn(
            "site", F.lit("payroll")
        ),
        discovery.extract_salary_page_urls(fetches).withColumn(
            "site", F.lit("salaries")
        ),
    ]
    targets = (df.select("site", "target_url") for df in url_dfs)
    return reduce(DataFrame.unionByName, targets).distinct()


def get_pending_urls(index_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the next crawl's queue: discovered URLs that were never fetched successfully."""
    fetch_history = (
        get_fetch_outcomes(fetches)
        .groupBy("site", F.col("url").alias("target_url"))
        .agg(
            F.count_distinct("page_id").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.bool_and("failed").alias("undelivered"),
        )
    )
    return (
        get_discovered_urls(index_pages, fetches)
        .join(fetch_history, ["site", "target_url"], "left")
        .fillna({"attempts": 0, "undelivered": True})
        .filter("undelivered")
        .drop("undelivered")
    )


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fetch attempts in ``data_dir`` into one page per URL and crawl."""
    return summarize_fetch_attempts(read_input(spark, data_dir, schemas.PAGE_FETCHES))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs discovered in ``data_dir`` that have no successful fetch."""
    inputs = read_inputs(spark, data_dir, schemas.INDEX_PAGES, schemas.PAGE_FETCHES)
    return get_pending_urls(*inputs)
