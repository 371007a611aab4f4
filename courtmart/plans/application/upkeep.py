"""Compaction of the application tables, with before-and-after file statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.sources.compaction import (
    TARGET_FILE_BYTES,
    compact,
    partition_file_stats,
)
from courtmart.sources.merges import complete_pending
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table


def compact_tables(
    warehouse: Warehouse,
    tables: Mapping[str, Table],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the tables and report row counts and before-and-after file stats per partition."""

    def get_file_stats(table: Table, suffix: str) -> DataFrame:
        stat_columns = (
            F.col(name).alias(f"{name}_{suffix}") for name in ("files", "bytes")
        )
        return partition_file_stats(warehouse, table).select(
            _partition_label(table), *stat_columns
        )

    def compact_and_report(table_name: str, table: Table) -> DataFrame:
        complete_pending(warehouse, table)
        stats_before = write_scratch_table(get_file_stats(table, "before"))
        compact(warehouse, table, target_bytes)
        report = (
            warehouse.read(table)
            .groupBy(*table.columns)
            .count()
            .groupBy(_partition_label(table))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .join(stats_before, "partition_label")
            .join(get_file_stats(table, "after"), "partition_label")
        )
        return report.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(compact_and_report, tables, tables.values()))


def _partition_label(table: Table) -> Column:
    label = (
        F.concat_ws("/", *table.partition_by) if table.partition_by else F.lit("All")
    )
    return label.alias("partition_label")
