"""Deterministic surrogate keys that are independent of input partitioning.

A 64-bit row hash starts to collide at a few billion rows, so these keys are structured to avoid
collisions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 22
PAGE_BITS = 63 - ROW_BITS
ORDINAL_BITS = 24
BUCKET_BITS = 16
MIN_ROWS_PER_TASK = 10_000


def position_key() -> Column:
    """Build a surrogate key from the source position ``(page_id, row_idx)`` without a shuffle.

    Up to two trillion pages of four million rows are bit-packed losslessly. Out-of-range positions
    are hashed to negative keys, which cannot collide with packed keys; ``check_key_collisions``
    detects collisions among the hashed keys.
    """
    page, row = F.col("page_id"), F.col("row_idx")
    in_range = page.between(0, 2**PAGE_BITS - 1) & row.between(0, 2**ROW_BITS - 1)
    hashed = F.xxhash64(page, row).bitwiseOR(F.lit(-(2**63)))
    return F.when(in_range, F.shiftleft(page, ROW_BITS).bitwiseOR(row)).otherwise(
        hashed
    )


def check_key_collisions(stored: DataFrame, key: str) -> None:
    """Raise if two rows share a hashed ``position_key``. File statistics prune all packed keys."""
    hashed = stored.filter(F.col(key) < 0)
    if not hashed.isEmpty() and (
        collision := hashed.groupBy(key).count().filter("count > 1").first()
    ):
        raise ValueError(f"Several rows were given the {key} {collision[key]}.")


def add_partitioned_key(
    rows: DataFrame,
    partition_by: Sequence[str],
    natural_key: Sequence[str],
    name: str,
    row_counts: Mapping[object, int],
) -> DataFrame:
    """Add a surrogate key column ``name`` that depends only on rows in the same table partition.

    Rows are numbered within hash buckets of ``natural_key``, which fills the low 40 bits without
    collisions or raises on overflow; a hash of the partition values distinguishes partitions.
    Reloading one partition therefore leaves all other keys unchanged.

    ``row_counts`` gives the approximate row count per value of the first partition column. Values
    are assigned to contiguous task ranges by cumulative count, so the result is clustered by
    partition, with large partitions split across tasks, and can be written without another shuffle
    or a sampling pass.
    """
    max_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max(sum(row_counts.values()) / max_tasks, MIN_ROWS_PER_TASK)
    partition_values = F.lit(list(row_counts)).cast("array<string>")
    partition_index = F.array_position(
        partition_values, F.col(partition_by[0]).cast("string")
    )
    offsets = F.lit([0, 0, *accumulate(row_counts.values())])
    start, end = (F.get(offsets, partition_index.cast("int") + i) for i in (0, 1))

    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(2**BUCKET_BITS))
    task_id = (
        (start + (end - start) * bucket / 2**BUCKET_BITS) / rows_per_task
    ).cast("int")
    prefix = F.xxhash64(*partition_by).bitwiseXOR(F.shiftleft(bucket, ORDINAL_BITS))
    ordinal = F.row_number().over(
        Window.partitionBy("_task", "_prefix").orderBy(*natural_key)
    )
    overflow_error = F.raise_error(f"A partition has too many rows for {name}.")
    checked_ordinal = F.when(ordinal < 2**ORDINAL_BITS, ordinal).otherwise(
        overflow_error
    )
    return (
        rows.withColumn("_task", task_id)
        .repartitionById(max_tasks, "_task")
        .withColumn("_prefix", prefix)
        .withColumn(name, F.col("_prefix").bitwiseXOR(checked_ordinal))
        .drop("_task", "_prefix")
    )
