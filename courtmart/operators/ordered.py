"""Row numbering, forward fill, ranking and medians that never sort a large group in one task."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join
from courtmart.operators.scans import LAST, SUM, Scan, scan_per_group
from courtmart.storage import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
ROW_OFFSET_MASK = 2**33 - 1


def add_dense_key(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col``, a sequential key from 1 to n in ``order_by`` order, which must be unique.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition row
    counts are collected to the driver, to compute each partition's starting offset.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK)
    numbered = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_place": row_offset}
        )
    )
    sizes = numbered.groupBy("_slice").count().toArrow().sort_by("_slice")
    preceding_counts = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets = sizes.select(["_slice"]).append_column("_earlier", preceding_counts)
    with_offsets = numbered.join(df.sparkSession.createDataFrame(offsets), "_slice")
    return with_offsets.select(
        *df.columns, (F.col("_earlier") + F.col("_place") + 1).alias(output_col)
    )


def forward_fill(
    df: DataFrame, column: str, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group."""

    def fill_nulls(groups: DataFrame, scan: Scan) -> DataFrame:
        scanned = scan(groups, LAST, F.col(column), by, order_by)
        return scanned.withColumn(column, F.coalesce(column, "_before")).drop("_before")

    return scan_per_group(df, by, fill_nulls)


def add_ascending_rank(
    df: DataFrame, column: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: 1 plus the number of group rows with a lower non-null ``column``."""
    df = checkpoint(df)
    ranks = _histogram(df, column, by).select(
        *by, column, (F.col("_lower") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [*by, column], "left")


def summary_with_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return ``count``, ``sum``, ``max`` and exact ``median`` of each group's non-null values.

    Groups with only nulls are omitted. Spark's built-in ``median`` is avoided because it holds all
    distinct values of a group in one task's memory.
    """
    histogram = _histogram(df, column, by)
    value = F.col(column)
    lower_count = F.col("_lower")
    equal_count = F.col("_equal")
    totals = histogram.groupBy(*by).agg(
        F.sum(equal_count).alias("count"),
        F.sum(value * equal_count).alias("sum"),
        F.max(value).alias("max"),
    )
    return (
        lookup_join(histogram, totals, by)
        .filter(
            F.col("count").between(2 * lower_count, 2 * (lower_count + equal_count))
        )
        .groupBy(*totals.columns)
        .agg(F.avg(value.cast("double")).alias("median"))
    )


def _histogram(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Count the rows equal to (``_equal``) and below (``_lower``) each distinct value per group."""

    def add_cumulative_counts(groups: DataFrame, scan: Scan) -> DataFrame:
        scanned = scan(groups, SUM, F.col("_equal"), by, [column])
        return scanned.withColumnRenamed("_before", "_lower").fillna(0, "_lower")

    counts = (
        df.dropna(subset=[column])
        .groupBy(*by, column)
        .agg(F.count("*").alias("_equal"))
    )
    return scan_per_group(checkpoint(counts), by, add_cumulative_counts)
