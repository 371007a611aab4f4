"""Audit reports for page loads: rejected records, batch outcomes and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.operators.joins import lookup_join
from courtmart.plans.jobs import Job, run_standalone
from courtmart.sources.inputs import read_input
from courtmart.sources.pages import parse_pages
from courtmart.sources.sites import LAYOUTS
from courtmart.sources.tables import Table, text_columns
from courtmart.storage import write_scratch_table

# Sentinel row_idx used when an entire page is rejected.
WHOLE_PAGE = -1

QUARANTINE = Table(
    "bronze",
    "page_quarantine",
    {
        **schemas.SOURCE_POSITION,
        **text_columns("site", "url", "reason"),
        "cells": "array<string>",
    },
)
LOAD_AUDIT = Table(
    "bronze",
    "load_audit",
    {
        "site": "string",
        "crawl_date": "date",
        "menu_text": "string",
        "page_count": "bigint",
        "row_count": "bigint",
        "outcome": "string",
        "is_current": "boolean",
    },
)


def rejects(fetches: DataFrame) -> DataFrame:
    """Return pages with an unexpected header and records with the wrong number of cells."""
    rejected_page = F.struct(
        F.lit(WHOLE_PAGE).alias("row_idx"), F.col("header").alias("cells")
    )
    is_accepted = F.col("accepted")
    return parse_pages(fetches, LAYOUTS).select(
        "page_id",
        "site",
        "url",
        F.when(is_accepted, "cell_count").otherwise("header").alias("reason"),
        F.inline(
            F.when(is_accepted, F.col("misfits")).otherwise(F.array(rejected_page))
        ),
    )


def batch_outcomes(fetches: DataFrame) -> DataFrame:
    """Return the batch size and partition write outcome per site, crawl date and menu entry."""
    batch_keys = ["site", "crawl_date", "menu_text"]
    attempted = fetches.filter(
        F.col("site").isin([layout.site for layout in LAYOUTS])
    ).select(*batch_keys, F.lit(0).alias("pages"), F.lit(0).alias("rows"))
    parsed = parse_pages(fetches, LAYOUTS).select(
        *batch_keys, F.lit(1).alias("pages"), F.size("records").alias("rows")
    )
    batch_sizes = (
        attempted.unionByName(parsed)
        .groupBy(*batch_keys)
        .agg(F.sum("pages").alias("page_count"), F.sum("rows").alias("row_count"))
    )
    partition_window = Window.partitionBy("site", "menu_text")
    has_rows = F.col("row_count") > 0
    load_date = F.when(has_rows, F.col("crawl_date"))
    outcome = (
        F.when(~has_rows, "skipped")
        .when(load_date == F.min(load_date).over(partition_window), "created")
        .otherwise("replaced")
    )
    is_current = has_rows & (load_date == F.max(load_date).over(partition_window))
    return batch_sizes.withColumns({"outcome": outcome, "is_current": is_current})


def header_variants(fetches: DataFrame) -> DataFrame:
    """Return each site's distinct headers with their page counts and first and last crawl dates."""
    return write_scratch_table(
        parse_pages(fetches, LAYOUTS)
        .groupBy("site", F.col("header").alias("header_cells"))
        .agg(
            F.count("*").alias("page_count"),
            F.min("crawl_date").alias("first_crawl"),
            F.max("crawl_date").alias("last_crawl"),
        )
    )


def find_overwritten_pages(fetches: DataFrame) -> DataFrame:
    """Return the pages whose rows were overwritten by a later crawl that did not reload their URL.

    A crawl overwrites an entire partition, so a page that fails or is rejected on refetch silently
    loses its earlier rows from the raw table. These URLs should be refetched first.
    """
    partition_keys = ["site", "menu_text"]
    load_date = F.when(F.size("records") > 0, F.col("crawl_date"))
    url_loads = write_scratch_table(
        parse_pages(fetches, LAYOUTS)
        .groupBy(*partition_keys, "url")
        .agg(
            F.max(load_date).alias("last_loaded"),
            F.max_by(F.size("records"), load_date).alias("rows_lost"),
        )
    )
    latest_crawls = url_loads.groupBy(*partition_keys).agg(
        F.max("last_loaded").alias("current_crawl")
    )
    return lookup_join(url_loads, latest_crawls, partition_keys).filter(
        F.col("last_loaded") < F.col("current_crawl")
    )


QUARANTINE_JOB = Job("page_quarantine", QUARANTINE, (schemas.PAGE_FETCHES,), rejects)
LOAD_AUDIT_JOB = Job("load_audit", LOAD_AUDIT, (schemas.PAGE_FETCHES,), batch_outcomes)


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of rejected pages and records, with the offending cells."""
    return run_standalone(spark, data_dir, QUARANTINE_JOB)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table, with one row per page load batch."""
    return run_standalone(spark, data_dir, LOAD_AUDIT_JOB)


def page_header_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's column headers to reveal schema drift."""
    return header_variants(read_input(spark, data_dir, schemas.PAGE_FETCHES))


def pages_lost_on_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose rows later crawls in ``data_dir`` dropped from the raw tables."""
    return find_overwritten_pages(read_input(spark, data_dir, schemas.PAGE_FETCHES))
