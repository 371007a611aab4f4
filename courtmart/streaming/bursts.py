"""Crawler monitoring: sessionize each URL's fetch attempts into retry bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.operators.intervals import merge_intervals
from courtmart.sources.change_logs import ChangeLog
from courtmart.sources.fetches import get_fetch_outcomes
from courtmart.sources.tables import text_columns
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table
from courtmart.streaming.jobs import (
    StreamJob,
    run_stream_into_scratch,
    deduplicate_stream,
)

# A gap longer than this between consecutive fetches starts a new burst.
BURST_GAP = timedelta(seconds=60)
URL_KEY = ["site", "url"]

FETCH_BURSTS = ChangeLog.declare(
    "live",
    "fetch_bursts",
    {
        **text_columns(*URL_KEY),
        **dict.fromkeys(("first_at", "last_at"), "timestamp"),
        **dict.fromkeys(("attempts", "failures"), "bigint"),
    },
    key=URL_KEY,
)


def new_attempts(fetches: DataFrame) -> DataFrame:
    """Return fetch outcomes, deduplicated across micro-batches."""
    return deduplicate_stream(get_fetch_outcomes(fetches))


def add_attempts(warehouse: Warehouse, attempts: DataFrame, batch_id: int) -> None:
    """Merge new attempts into each URL's bursts; a late attempt may merge two existing bursts."""
    # Attempts in the same BURST_GAP-wide time bucket always share a burst. Pre-aggregating them
    # bounds the rows per URL by elapsed time, regardless of how often it is fetched.
    time_bucket = F.floor(F.unix_seconds("fetched_at") / BURST_GAP.total_seconds())
    bucketed_df = attempts.groupBy(*URL_KEY, time_bucket).agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failures"),
    )
    existing_df = FETCH_BURSTS.before(warehouse, batch_id, attempts)
    sum_exprs = [F.sum(name).alias(name) for name in ("attempts", "failures")]
    intervals_df = existing_df.union(bucketed_df.select(*existing_df.columns))
    bursts_df = merge_intervals(
        intervals_df, URL_KEY, "first_at", "last_at", sum_exprs, F.lit(BURST_GAP)
    )
    FETCH_BURSTS.upsert(warehouse, write_scratch_table(bursts_df), batch_id)


BURSTS_JOB = StreamJob(
    "stream_fetch_bursts",
    FETCH_BURSTS,
    schemas.PAGE_FETCHES,
    new_attempts,
    add_attempts,
)


def stream_fetch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in ``data_dir`` and return the bursts for each URL."""
    return run_stream_into_scratch(spark, data_dir, BURSTS_JOB)
