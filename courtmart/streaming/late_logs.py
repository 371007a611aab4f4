"""Watermarked hourly log counts, with late rows routed to a separate table.

Spark's built-in watermark drops late rows and advances per micro-batch. This one advances per
delivery, regardless of batch boundaries: a delivery's watermark is the maximum event time of all
earlier deliveries minus the allowed delay. The stream keeps no state in Spark. Each batch reads the
stored counts only for hours in which it has on-time rows, so it never reads closed windows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.hours import hour_start
from courtmart.operators.joins import lookup_join
from courtmart.plans.application.logs import valid_logs
from courtmart.sources.change_logs import ChangeLog
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table
from courtmart.streaming.jobs import StreamJob

ALLOWED_DELAY = timedelta(hours=2)
HOUR_AND_LEVEL = ["hour_start", "log_level"]

ON_TIME_COUNTS = ChangeLog.declare(
    "live",
    "on_time_logs",
    {"hour_start": "timestamp", "log_level": "string", "row_count": "bigint"},
    key=HOUR_AND_LEVEL,
)
LATE_LOGS = Table(
    "live",
    "late_logs",
    {**schemas.LOG_DELIVERIES.columns, "batch_id": "bigint"},
    ("batch_id",),
)
# Each batch stores the two most recent deliveries and the running maximum event time at each. The
# next batch may contain more rows of the last delivery, whose watermark comes from the one before.
DELIVERY_WATERMARKS = Table(
    "live",
    "log_delivery_marks",
    {"delivered_at": "timestamp", "latest_event": "timestamp", "batch_parity": "int"},
    partition_by=("batch_parity",),
)


def add_deliveries(
    warehouse: Warehouse,
    logs: DataFrame,
    batch_id: int,
    delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Count a batch's on-time rows and write its late rows to ``LATE_LOGS``. Safe to replay."""
    warehouse.create(DELIVERY_WATERMARKS)
    prev_watermarks_df = warehouse.read(DELIVERY_WATERMARKS).filter(
        F.col("batch_parity") != batch_id % 2
    )
    # This unpartitioned window holds one row per delivery in the batch, not one per log row.
    preceding_window = Window.orderBy("delivered_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deliveries_df = write_scratch_table(
        prev_watermarks_df.drop("batch_parity")
        .union(logs.select("delivered_at", "event_time"))
        .groupBy("delivered_at")
        .agg(F.max("latest_event").alias("latest_event"))
        .withColumn("latest_before", F.max("latest_event").over(preceding_window))
    )
    joined_df = lookup_join(logs, deliveries_df, ["delivered_at"])
    is_late = (F.col("event_time") < F.col("latest_before") - delay).eqNullSafe(True)
    late_df = joined_df.filter(is_late).withColumn("batch_id", F.lit(batch_id))
    warehouse.overwrite_partitions(LATE_LOGS, late_df)

    new_counts_df = _count_per_hour(joined_df.filter(~is_late), "row_count")
    combined_df = ON_TIME_COUNTS.before(warehouse, batch_id, new_counts_df).union(
        new_counts_df
    )
    totals_df = combined_df.groupBy(*HOUR_AND_LEVEL).agg(
        F.sum("row_count").alias("row_count")
    )
    ON_TIME_COUNTS.upsert(warehouse, write_scratch_table(totals_df), batch_id)

    watermarks_df = deliveries_df.orderBy(F.desc("delivered_at")).limit(2)
    watermarks_df = watermarks_df.withColumn(
        "latest_event", F.greatest("latest_event", "latest_before")
    )
    warehouse.overwrite(
        DELIVERY_WATERMARKS,
        watermarks_df.withColumn("batch_parity", F.lit(batch_id % 2)),
    )


def watermarked_job(delay: timedelta = ALLOWED_DELAY) -> StreamJob:
    """Build the job that reads log deliveries, which must arrive in delivery time order."""
    apply_batch = partial(add_deliveries, delay=delay)
    source = schemas.LOG_DELIVERIES
    return StreamJob(
        "stream_logs_watermarked", ON_TIME_COUNTS, source, valid_logs, apply_batch
    )


def hourly_report(warehouse: Warehouse, delay: timedelta = ALLOWED_DELAY) -> DataFrame:
    """Return on-time and late row counts per hour and log level, flagging closed windows."""
    watermark = (
        warehouse.read(DELIVERY_WATERMARKS).agg(F.max("latest_event") - delay).scalar()
    )
    return (
        ON_TIME_COUNTS.current(warehouse)
        .join(
            _count_per_hour(warehouse.read(LATE_LOGS), "late_count"),
            HOUR_AND_LEVEL,
            "full",
        )
        .fillna(0)
        .withColumn("is_closed", F.col("hour_start") + timedelta(hours=1) <= watermark)
    )


def _count_per_hour(logs: DataFrame, count_col: str) -> DataFrame:
    hour = hour_start(F.col("event_time")).alias("hour_start")
    return logs.groupBy(hour, "log_level").agg(F.count("*").alias(count_col))
