"""The log table, partitioned by UTC hour and log level to allow partition pruning."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.hours import hour_label
from courtmart.sources.inputs import read_input
from courtmart.sources.merges import complete_pending
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

LOGS = Table(
    "application",
    "logs",
    {**schemas.APP_LOGS.columns, "event_hour": "string"},
    partition_by=("event_hour", "log_level"),
)
REQUIRED_FIELDS = ("log_level", "event_time", "message")

RUN_MARKERS_SQL = """
    VALUES
        ('info', :midnight, 'Run marker', array('load', 'verify', 'publish')),
        ('warning', :midnight, 'Run marker', array('load', 'verify', 'publish')),
        ('error', :midnight, 'Run marker', array('load', 'verify', 'publish'))
    AS markers (log_level, event_time, message, call_stack)
"""


def valid_logs(logs: DataFrame) -> DataFrame:
    """Drop rows with a null required field or stack frame. Parquet enforces neither constraint."""
    has_null_frame = F.exists("call_stack", F.isnull).eqNullSafe(True)
    return logs.dropna(subset=REQUIRED_FIELDS).filter(~has_null_frame)


def prepare_log_rows(logs: DataFrame) -> DataFrame:
    """Return valid rows with ``event_hour``; late-arriving rows are partitioned by event time."""
    return valid_logs(logs).withColumn("event_hour", hour_label(F.col("event_time")))


def append_logs(warehouse: Warehouse, logs: DataFrame) -> None:
    """Append the valid rows to the log table."""
    complete_pending(warehouse, LOGS)
    warehouse.append(LOGS, prepare_log_rows(logs))


def load_logs(warehouse: Warehouse, logs: DataFrame) -> None:
    """Recreate the log table and load the valid rows into it."""
    if warehouse.exists(LOGS):
        complete_pending(warehouse, LOGS)
    warehouse.recreate(LOGS)
    append_logs(warehouse, logs)


def insert_run_markers(warehouse: Warehouse, run_day: date | None = None) -> None:
    """Insert one marker row per log level at 00:00 UTC on ``run_day``, which defaults to today."""
    midnight = datetime.combine(run_day or datetime.now(UTC).date(), time(), UTC)
    append_logs(
        warehouse, warehouse.spark.sql(RUN_MARKERS_SQL, args={"midnight": midnight})
    )


def scan_level(warehouse: Warehouse, level: str, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` for one log level, reading only that level's partitions."""
    return warehouse.read(LOGS).filter(F.col("log_level") == level).select(*columns)


def summarize_level_files(warehouse: Warehouse, level: str) -> DataFrame:
    """Summarize the data files and row counts of one log level by hour."""
    logs_with_files = warehouse.read(LOGS, "file_path", "file_size").filter(
        F.col("log_level") == level
    )
    return (
        logs_with_files.groupBy("event_hour", "file_path", "file_size")
        .count()
        .groupBy("event_hour")
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list("file_path")).alias("file_paths"),
            F.count("*").cast("int").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )
    )


def partition_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, stack frame count and earliest event time per hour and log level."""
    return (
        warehouse.read(LOGS)
        .groupBy(*LOGS.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(F.array_size("call_stack")), F.lit(0)).alias(
                "frame_count"
            ),
            F.min("event_time").alias("first_event_time"),
        )
    )


def logs_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the application logs from ``data_dir`` and return the log table."""
    return _load_logs_warehouse(spark, data_dir).read(LOGS)


def logs_literal_insert(
    spark: SparkSession, data_dir: str, run_day: date | None = date(2025, 7, 15)
) -> DataFrame:
    """Load logs, insert run markers and summarize the partitions; ``run_day=None`` means today."""
    warehouse = _load_logs_warehouse(spark, data_dir)
    insert_run_markers(warehouse, run_day)
    return partition_summary(warehouse)


def logs_level_scan(
    spark: SparkSession,
    data_dir: str,
    level: str = "info",
    columns: Sequence[str] = ("message",),
) -> DataFrame:
    """Load the log table and select ``columns`` for one log level."""
    return scan_level(_load_logs_warehouse(spark, data_dir), level, columns)


def logs_scan_files(
    spark: SparkSession, data_dir: str, level: str = "info"
) -> DataFrame:
    """Load the log table and report the data files for one log level."""
    return summarize_level_files(_load_logs_warehouse(spark, data_dir), level)


def _load_logs_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_logs(warehouse, read_input(spark, data_dir, schemas.APP_LOGS))
    return warehouse
