"""Reloads of entire (season, phase) partitions of stat lines from corrected pulls."""

import logging
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.operators.joins import lookup_join
from courtmart.plans.bronze.batches import (
    LoadLog,
    partition_filter,
    keep_latest_batches,
)
from courtmart.sources.inputs import read_inputs
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table

logger = logging.getLogger(__name__)

# Variant of the raw stat table that also records which pull each row came from.
PULLED_STATS = Table(
    "bronze", "pulled_stats", schemas.STAT_RELOADS.columns, schemas.PERIOD
)


def get_latest_pulls(pulls: DataFrame) -> DataFrame:
    """Return the rows of the latest pull for each season and phase."""
    return keep_latest_batches(pulls, schemas.PLAYER_STATS, "pulled_at", rows=F.lit(1))


def load_pulls(warehouse: Warehouse, table: Table, pulls: DataFrame) -> None:
    """Load the pulls one by one, oldest first.

    A pull overwrites the (season, phase) partitions it has rows for, unless they already contain a
    newer pull or crawl. There is no row-level merge.
    """
    warehouse.create(table)
    log = LoadLog(warehouse, table)
    as_of = F.unix_micros("pulled_at")
    batches = sorted(pulls.select(as_of, *schemas.PERIOD).distinct().collect())
    if not batches:
        logger.info("%s: skipped a batch of 0 rows", table)
    for timestamp, rows in groupby(batches, itemgetter(0)):
        periods = [row[1:] for row in rows if log.offer(row[1:], timestamp)]
        pull = pulls.filter(F.col("pulled_at") == F.timestamp_micros(F.lit(timestamp)))
        warehouse.load_batch(
            table, pull.filter(partition_filter(schemas.PERIOD, periods))
        )
        log.save()


def diff_reload(stats: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the players whose rows a reload would add, remove or change, per season and phase.

    Rows are keyed by ``player_team`` and compared as multisets of their ``pos`` and measure
    strings, ignoring rank and source position.
    """
    key_cols = [*schemas.PERIOD, "player_team"]
    compare_cols = [*key_cols, "pos", *schemas.MEASURES]
    reloaded_periods = write_scratch_table(pulls.select(*schemas.PERIOD).distinct())
    existing = lookup_join(stats, reloaded_periods, schemas.PERIOD, "left_semi")
    combined = existing.select(*compare_cols, F.lit(True).alias("is_old")).unionByName(
        get_latest_pulls(pulls).select(*compare_cols, F.lit(False).alias("is_old"))
    )
    change_kind = (
        F.when(F.col("old_lines") == 0, "added")
        .when(F.col("new_lines") == 0, "removed")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*compare_cols)
        .agg(
            F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("old").alias("old_lines"),
            F.sum("new").alias("new_lines"),
            F.bool_or(F.col("old") != F.col("new")).alias("differs"),
        )
        .filter("differs")
        .select(*key_cols, change_kind.alias("change_kind"), "old_lines", "new_lines")
    )


def stats_reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that the delivered pulls would make to the raw stat table."""
    return diff_reload(
        *read_inputs(spark, data_dir, schemas.PLAYER_STATS, schemas.STAT_RELOADS)
    )
