"""Deduplicate redelivered user events so that each is stored exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.streaming.jobs import (
    StreamJob,
    run_stream_into_scratch,
    deduplicate_stream,
)

# Each micro-batch writes its own partition, so a replayed batch overwrites its earlier output.
UNIQUE_EVENTS = Table(
    "live",
    "user_events",
    {**schemas.USER_EVENTS.columns, "batch_id": "bigint"},
    partition_by=("batch_id",),
)


def new_events(events: DataFrame) -> DataFrame:
    """Deduplicate events. Those with a null ID cannot be identified, so they are always kept."""
    has_id = F.col("event_id").isNotNull()
    return deduplicate_stream(events.filter(has_id)).unionByName(events.filter(~has_id))


def _write_event_batch(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    warehouse.overwrite_partitions(
        UNIQUE_EVENTS, events.withColumn("batch_id", F.lit(batch_id))
    )


EVENTS_JOB = StreamJob(
    "stream_events_dedup",
    UNIQUE_EVENTS,
    schemas.USER_EVENTS,
    new_events,
    _write_event_batch,
)


def stream_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user events in ``data_dir`` and return the deduplicated event table."""
    return run_stream_into_scratch(spark, data_dir, EVENTS_JOB).drop("batch_id")
