"""Compact the small files left by appends without changing a table's rows."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from courtmart import storage
from courtmart.sources.merges import complete_pending, publish
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20


def partition_file_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` for each non-empty partition."""
    return (
        warehouse.read(table, "file_path", "file_size")
        .select(*table.partition_by, "file_path", "file_size")
        .distinct()
        .groupBy(*table.partition_by)
        .agg(F.count("*").cast("int").alias("files"), F.sum("file_size").alias("bytes"))
        .filter(F.col("files") > 0)
    )


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite only the partitions that have more files than their size requires.

    The rows are staged and verified by checksum before any file is replaced. An interrupted
    compaction is completed by the next compaction or load.
    """
    complete_pending(warehouse, table)
    partition_cols = list(table.partition_by)
    target_file_count = F.ceil(F.col("bytes") / target_bytes)
    to_compact = (
        partition_file_stats(warehouse, table)
        .filter(F.col("files") > target_file_count)
        .drop("files")
        .toArrow()
    )
    if not len(to_compact):
        return
    file_counts = [
        math.ceil(size / target_bytes) for size in to_compact["bytes"].to_pylist()
    ]
    rows = warehouse.read(table, "file_path", "row_index")
    if partition_cols:
        # The plan is small: one row per partition, which the catalog already holds in memory.
        plan = to_compact.select(partition_cols).append_column("_pieces", [file_counts])
        plan = plan.append_column("_end", [list(accumulate(file_counts))])
        rows = rows.join(
            F.broadcast(warehouse.spark.createDataFrame(plan)), partition_cols
        )
        rows = rows.filter(
            F.col(partition_cols[0]).isin(
                to_compact[partition_cols[0]].unique().to_pylist()
            )
        )
    else:
        rows = rows.withColumns({"_pieces": F.lit(file_counts[0]), "_end": F.lit(0)})

    # Each hash bucket of a partition goes to a different task, so it becomes exactly one file.
    num_writers = max(
        *file_counts, int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = F.pmod(F.xxhash64("file_path", "row_index"), "_pieces")
    writer_id = (
        F.pmod(F.col("_end") - bucket, F.lit(num_writers)).cast("int").alias("_writer")
    )
    with storage.staging_folder(
        warehouse.spark, warehouse.notes_path("staging")
    ) as staging_dir:
        staged_path = f"{staging_dir}/rows"
        rows.select(*table.columns, writer_id).write.parquet(staged_path)
        if _checksum(warehouse.spark.read.parquet(staged_path), table) != _checksum(
            rows, table
        ):
            raise RuntimeError(
                f"The compacted rows of {table} differ; its files were kept."
            )
        publish(warehouse, table, staged_path, writers=num_writers)


def _checksum(rows: DataFrame, table: Table) -> Row:
    """Return the row count and sum of row hashes. Hashing JSON captures which columns are null."""
    row_hash = F.xxhash64(F.to_json(F.struct(*table.columns)), *table.columns)
    return rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
