"""Deterministic top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.functions.exact import high_precision_mean
from courtmart.operators.joins import lookup_join
from courtmart.storage import checkpoint, write_scratch_table

BUCKETS_PER_RANK = 16


def top_k_groups(df: DataFrame, by: str, column: str, k: int) -> DataFrame:
    """Return all rows of the ``k`` groups with the highest mean, breaking ties by smallest key."""
    scores = df.groupBy(by).agg(high_precision_mean(F.col(column)).alias("_score"))
    top_groups = scores.orderBy(F.desc_nulls_last("_score"), by).limit(k)
    return lookup_join(df, top_groups, [by], "left_semi")


def prune_top_k_candidates(
    df: DataFrame, by: Sequence[str], member_col: str, columns: Sequence[str], k: int
) -> DataFrame:
    """Null out values that are too low to put a member in its group's top ``k``.

    Members are hashed into buckets. The ``k`` highest bucket maxima belong to ``k`` different
    members, so no lower value can qualify. Computing this threshold needs no per-member state, but
    costs an extra pass over ``df``.
    """
    threshold_cols = {name: f"_floor_{name}" for name in columns}
    bucket = F.pmod(F.xxhash64(member_col), F.lit(BUCKETS_PER_RANK * max(k, 1))).alias(
        "_bucket"
    )

    def kth_highest(name: str) -> Column:
        return F.get(F.sort_array(F.collect_list(name), asc=False), k - 1).alias(
            threshold_cols[name]
        )

    def mask_below_threshold(name: str) -> Column:
        return F.when(
            F.col(name) >= F.coalesce(threshold_cols[name], name), F.col(name)
        )

    maxima = df.groupBy(*by, bucket).agg(*(F.max(name).alias(name) for name in columns))
    thresholds = write_scratch_table(
        maxima.groupBy(*by).agg(*map(kth_highest, columns))
    )
    return (
        lookup_join(df, thresholds, by)
        .withColumns({name: mask_below_threshold(name) for name in columns})
        .drop(*threshold_cols.values())
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], column: str, k: int, output_col: str
) -> DataFrame:
    """Return the rows whose descending rank within their group is at most ``k``, including ties.

    Each partition first keeps its local top ``k``. These candidates are ranked by distinct value,
    so even a very large set of ties is never sorted in one task. Null values are not ranked.
    """
    local_window = Window.partitionBy("_partition", *by).orderBy(F.desc(column))
    candidates = checkpoint(
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("_place", F.rank().over(local_window))
        .filter(F.col("_place") <= k)
        .drop("_partition", "_place")
    )
    group_window = Window.partitionBy(*by).orderBy(F.desc(column))
    ranks = (
        candidates.groupBy(*by, column)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_place", F.row_number().over(group_window))
        .filter(F.col("_place") <= k)
        .select(
            *by,
            column,
            (F.sum("_tied").over(group_window) - F.col("_tied") + 1).alias(output_col),
        )
        .filter(F.col(output_col) <= k)
    )
    return lookup_join(
        candidates,
        ranks.withColumn(output_col, F.col(output_col).cast("int")),
        [*by, column],
    )
