"""Copy-on-write merges and upserts for tables with a single partition column.

Parquet has no ``MERGE``, so the affected partitions are read, updated and overwritten; all others
are left untouched. Overwriting multiple directories is not atomic, and rows lost in a partial write
would be unrecoverable. The updated rows are therefore staged in the warehouse first, and the next
merge into the table completes any interrupted overwrite.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart import storage
from courtmart.operators.joins import lookup_join
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse


def upsert(
    warehouse: Warehouse, table: Table, changes_df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Replace stored rows that match ``changes_df`` on ``key_cols`` and insert the new rows."""

    def merge_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return lookup_join(
            target_df, source_df.select(*key_cols), key_cols, "left_anti"
        ).unionByName(source_df)

    merge_into(warehouse, table, changes_df, merge_rows)


def merge_into(
    warehouse: Warehouse,
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions present in ``changes_df`` with ``merge_fn(target_df, changes_df)``.

    The changes must have the table's columns. If the table has no files, they are written as is.
    """
    complete_pending(warehouse, table)
    if not warehouse.read(table).inputFiles():
        warehouse.overwrite_partitions(table, changes_df)
        return
    changes_df = storage.write_scratch_table(changes_df)
    if partition_values := _collect_partition_labels(changes_df, table):
        rewrite_partitions(
            warehouse,
            table,
            partition_values,
            lambda target_df: merge_fn(target_df, changes_df),
        )


def rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    partition_values: Sequence[str | int],
    transform_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the given partitions by applying ``transform_fn``, which may leave some empty."""
    (partition_col,) = table.partition_by
    complete_pending(warehouse, table)
    updated_df = transform_fn(
        warehouse.read(table).filter(F.col(partition_col).isin(list(partition_values)))
    )
    with storage.staging_folder(
        warehouse.spark, warehouse.notes_path("staging")
    ) as staging_dir:
        staged_path = f"{staging_dir}/rows"
        updated_df.select(*table.columns).write.parquet(staged_path)
        staged_values = _collect_partition_labels(
            warehouse.spark.read.schema(table.schema).parquet(staged_path), table
        )
        publish(
            warehouse,
            table,
            staged_path,
            emptied=sorted(set(partition_values) - set(staged_values)),
        )


def publish(
    warehouse: Warehouse,
    table: Table,
    staged_path: str,
    emptied: Sequence[str | int] = (),
    writers: int | None = None,
) -> None:
    """Overwrite partitions with the rows at ``staged_path``, writing a marker for crash recovery.

    If ``writers`` gives a task count, each row's ``_writer`` selects the task that writes it.
    """
    pending = {"staged": staged_path, "emptied": emptied, "writers": writers}
    storage.write_text_file(
        warehouse.spark, _pending_marker_path(warehouse, table), json.dumps(pending)
    )
    complete_pending(warehouse, table)


def complete_pending(warehouse: Warehouse, table: Table) -> None:
    """Create the table if it is missing, and complete any pending partition overwrite."""
    warehouse.create(table)
    if not (
        marker_json := storage.read_text_file(
            warehouse.spark, _pending_marker_path(warehouse, table)
        )
    ):
        return
    pending = json.loads(marker_json)
    staged_df = warehouse.spark.read.schema(f"{table.schema}, _writer int").parquet(
        pending["staged"]
    )
    if pending["writers"]:
        warehouse.overwrite(
            table, staged_df.repartitionById(pending["writers"], "_writer")
        )
    else:
        warehouse.overwrite_partitions(table, staged_df)
    for partition_value in pending["emptied"]:
        warehouse.empty_partition(table, {table.partition_by[0]: partition_value})
    storage.write_text_file(warehouse.spark, _pending_marker_path(warehouse, table), "")


def _collect_partition_labels(df: DataFrame, table: Table) -> list[str | int]:
    """Collect the distinct partition values, bounded by the table's catalog partition count."""
    return [value for (value,) in df.select(*table.partition_by).distinct().collect()]


def _pending_marker_path(warehouse: Warehouse, table: Table) -> str:
    return warehouse.notes_path(f"pending/{table}")
