"""Exactly-once ingestion of named batches into persistent log and event tables, across runs.

A batch is marked as loaded after its rows are appended. If a run fails in between, the next run
appends only the batch's missing rows, so existing rows are never rewritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart import storage
from courtmart.functions.hours import instant_label
from courtmart.operators.joins import lookup_join
from courtmart.plans.application.events import EVENTS, fill_missing_ids
from courtmart.plans.application.logs import LOGS, prepare_log_rows
from courtmart.sources.merges import complete_pending
from courtmart.sources.tables import Table, text_columns
from courtmart.sources.warehouse import Warehouse

BATCH = ["table_name", "batch_name"]
DELIVERED_LOGS = Table(
    "application",
    "delivered_logs",
    {**LOGS.columns, "batch_name": "string"},
    LOGS.partition_by,
)
DELIVERED_EVENTS = Table(
    "application", "delivered_events", {**EVENTS.columns, "batch_name": "string"}
)
LOADED_BATCHES = Table(
    "application",
    "loaded_batches",
    {**text_columns(*BATCH), "offered_rows": "bigint", "loaded_in": "int"},
    partition_by=("table_name", "loaded_in"),
)
TABLES = {"logs": DELIVERED_LOGS, "events": DELIVERED_EVENTS}


def assign_log_batches(deliveries: DataFrame) -> DataFrame:
    """Assign each log row a ``batch_name`` from its UTC delivery time."""
    batch_name = instant_label(F.col("delivered_at"))
    return deliveries.withColumn("batch_name", batch_name).drop("delivered_at")


def assign_event_batches(events: DataFrame, prefix: str = "") -> DataFrame:
    """Assign each event to the batch ``<prefix>with_id`` or ``<prefix>without_id``."""
    batch_name = F.when(F.isnull("event_id"), f"{prefix}without_id").otherwise(
        f"{prefix}with_id"
    )
    return events.withColumn("batch_name", batch_name)


def ingest(warehouse: Warehouse, logs: DataFrame, events: DataFrame) -> None:
    """Run one ingestion, appending valid log rows and all events from batches not yet loaded."""
    counter_path = warehouse.notes_path("ingest/runs")
    run_id = int(storage.read_text_file(warehouse.spark, counter_path) or 0) + 1
    storage.write_text_file(warehouse.spark, counter_path, str(run_id))
    warehouse.create(LOADED_BATCHES)

    def get_missing_logs(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        return _subtract_stored_rows(prepare_log_rows(incoming), existing)

    def get_missing_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        return fill_missing_ids(
            _subtract_stored_rows(
                incoming, existing.withColumn("event_id", F.col("given_id"))
            )
        )

    _append_idempotently(warehouse, "logs", logs, get_missing_logs, run_id)
    _append_idempotently(warehouse, "events", events, get_missing_events, run_id)


def batch_report(warehouse: Warehouse) -> DataFrame:
    """Report the run ID and the stored and rejected row counts for each loaded batch."""
    log_counts, event_counts = (
        warehouse.read(table)
        .groupBy(F.lit(table_name).alias("table_name"), "batch_name")
        .count()
        for table_name, table in TABLES.items()
    )
    stored_count = F.coalesce("count", F.lit(0))
    rejected_count = (F.col("offered_rows") - stored_count).alias("rejected_rows")
    batch_counts = warehouse.read(LOADED_BATCHES).join(
        log_counts.union(event_counts), BATCH, "left"
    )
    return batch_counts.select(
        *BATCH, "loaded_in", stored_count.alias("stored_rows"), rejected_count
    )


def _append_idempotently(
    warehouse: Warehouse,
    table_name: str,
    source: DataFrame,
    get_missing_rows: Callable[[DataFrame, DataFrame], DataFrame],
    run_id: int,
) -> None:
    table = TABLES[table_name]
    complete_pending(warehouse, table)
    loaded_batches = warehouse.read(LOADED_BATCHES).filter(
        F.col("table_name") == table_name
    )
    batch_sizes = source.groupBy("batch_name").agg(F.count("*").alias("offered_rows"))
    pending_batches = storage.write_scratch_table(
        batch_sizes.join(loaded_batches, "batch_name", "left_anti")
    )
    if pending_batches.isEmpty():
        return
    incoming, existing = (
        lookup_join(df, pending_batches, ["batch_name"], "left_semi")
        for df in (source, warehouse.read(table))
    )
    warehouse.append(table, get_missing_rows(incoming, existing), attempt=run_id)
    batch_records = pending_batches.withColumns(
        {"table_name": F.lit(table_name), "loaded_in": F.lit(run_id)}
    )
    warehouse.overwrite_partitions(LOADED_BATCHES, batch_records)


def _subtract_stored_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``incoming`` EXCEPT ALL ``existing``, with no shuffle in the usual empty case."""
    return (
        incoming
        if existing.isEmpty()
        else incoming.exceptAll(existing.select(*incoming.columns))
    )
