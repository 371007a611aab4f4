"""The most frequent messages (heavy hitters) in the application logs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.sources.inputs import read_input


def frequent_messages(logs: DataFrame, support: float = 0.01) -> DataFrame:
    """Return all messages with at least ``support`` of a level's rows, and none below half of that.

    Each task keeps a fixed-size frequent-items sketch per level, so the many messages that occur
    once are never shuffled. The sketch is sized to keep the error under a tenth of ``support``.
    """
    k = math.ceil(2 / support)
    max_items_tracked = math.ceil(40 / support)
    sketch = F.call_function(
        "approx_top_k", F.col("message"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        logs.dropna(subset=["log_level", "message"])
        .groupBy("log_level")
        .agg(F.count("*").alias("level_rows"), sketch.alias("top"))
        .select(
            "log_level",
            F.inline("top").alias("message", "count_estimate"),
            "level_rows",
        )
        .filter(F.col("count_estimate") >= 0.75 * support * F.col("level_rows"))
    )


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which messages make up at least 1% of their log level in ``data_dir``."""
    return frequent_messages(read_input(spark, data_dir, schemas.APP_LOGS))
