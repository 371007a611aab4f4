"""Skew-tolerant prefix scans (running aggregates) over ordered groups.

A window function processes a whole group in one task. That is cheapest for regular groups, but
does not scale to a group that holds a large share of the table. ``scan_per_group`` therefore counts
the groups first and runs the same computation in two ways: regular groups use plain windows after
one shuffle, while skewed groups are range-partitioned into slices, scanned in parallel and combined.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join
from courtmart.storage import checkpoint, write_scratch_table

MAX_GROUP_ROWS_SETTING = "spark.courtmart.maxGroupRows"
MAX_GROUP_ROWS = 100_000
KEY_BUCKETS = 2048


class ScanAggregate(NamedTuple):
    """An aggregate of ``_value`` that can be computed by combining partial results."""

    running: Callable[[], Column]
    of_slice: Callable[[Sequence[str]], Column]
    combine: Callable[[Column, Column], Column]


SUM = ScanAggregate(
    running=lambda: F.sum("_value"),
    of_slice=lambda order_by: F.sum("_value"),
    combine=lambda left, right: F.coalesce(left + right, left, right),
)
LAST = ScanAggregate(
    running=lambda: F.last("_value", ignorenulls=True),
    of_slice=lambda order_by: F.max_by(
        "_value", F.when(F.isnotnull("_value"), F.struct(*order_by))
    ),
    combine=lambda left, right: F.coalesce(right, left),
)

# scan(rows, fold, value, by, order_by) adds ``_before``: the aggregate of the non-null values in the
# group's preceding rows, or null if there are none. The sort key must be unique within a group.
Scan = Callable[
    [DataFrame, ScanAggregate, Column, Sequence[str], Sequence[str]], DataFrame
]


def scan_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, scan)`` to all groups, choosing the scan strategy by group size.

    ``keys`` must be non-null. Counting the groups triggers a Spark job and an extra pass over
    ``rows``, so checkpoint expensive inputs. A group is treated as skewed if it has more than
    ``spark.courtmart.maxGroupRows`` rows.
    """
    skewed_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > _get_max_group_rows(rows))
        .drop("count")
    )
    if skewed_keys.isEmpty():
        return transform(rows.repartition(*keys), window_scan)
    skewed_keys = write_scratch_table(skewed_keys)
    non_skewed_rows = lookup_join(rows, skewed_keys, keys, "left_anti").repartition(
        *keys
    )
    return transform(non_skewed_rows, window_scan).unionByName(
        transform(lookup_join(rows, skewed_keys, keys, "left_semi"), sliced_scan)
    )


def detect_skewed_keys(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> Column | None:
    """Return a predicate that matches the skewed keys in ``tables``, or None if there are none.

    Rows are counted per hash bucket of the key, which keeps the shuffle small. The predicate also
    matches non-skewed keys that share a bucket with a skewed one.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    buckets = reduce(
        DataFrame.union, (rows.select(bucket.alias("bucket")) for rows in tables)
    )
    bucket_sizes = dict(buckets.groupBy("bucket").count().collect())
    threshold = sum(bucket_sizes.values()) / KEY_BUCKETS + _get_max_group_rows(buckets)
    skewed_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    )
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def window_scan(
    rows: DataFrame,
    fold: ScanAggregate,
    value: Column,
    by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Run a ``Scan`` with a window function, processing each group in a single task."""
    prefix_agg = fold.running().over(_earlier(by, order_by))
    return (
        rows.withColumn("_value", value)
        .withColumn("_before", prefix_agg)
        .drop("_value")
    )


def sliced_scan(
    rows: DataFrame,
    fold: ScanAggregate,
    value: Column,
    by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Run a ``Scan`` over range-partitioned slices, carrying the aggregate across slices."""
    # Range bounds come from a random sample; checkpoint so both consumers below see the same ones.
    sliced = checkpoint(
        rows.withColumn("_value", value)
        .repartitionByRange(*by, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    slice_keys = ["_slice", *by]
    carry_in = (
        sliced.groupBy(*slice_keys)
        .agg(fold.of_slice(order_by).alias("_value"))
        .withColumn("_carried", fold.running().over(_earlier(by, ["_slice"])))
        .filter(F.col("_carried").isNotNull())
        .select(F.struct(*slice_keys).alias("_piece"), "_carried")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = sliced.repartitionById(num_partitions, "_slice")
    # Only a slice's first group can start in an earlier slice, so the broadcast has at most one row
    # per shuffle partition.
    return (
        repartitioned.withColumn(
            "_within", fold.running().over(_earlier(slice_keys, order_by))
        )
        .join(F.broadcast(carry_in), F.struct(*slice_keys) == F.col("_piece"), "left")
        .withColumn("_before", fold.combine(F.col("_carried"), F.col("_within")))
        .drop("_value", "_slice", "_piece", "_carried", "_within")
    )


def add_exclusive_prefix_sum(
    rows: DataFrame,
    value: Column,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the preceding rows of a group of any size.

    If ``by`` is empty, the whole table is one group. ``rows`` is read twice, so materialize
    expensive inputs.
    """
    scanned = sliced_scan(rows, SUM, value, by, order_by)
    return scanned.withColumn(output_col, F.coalesce("_before", F.lit(0))).drop(
        "_before"
    )


def _get_max_group_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def _earlier(by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
