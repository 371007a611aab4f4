"""Injury frequency, duration and recurrence by type."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.values import register_sql_functions
from courtmart.operators.ordered import summary_with_median
from courtmart.plans.silver.dimensions import injury_dimension
from courtmart.sources.inputs import read_input
from courtmart.storage import checkpoint

RECURRENCE_DAYS = 365

CASES_PER_MONTH_SQL = """
    WITH dated AS (
        SELECT injury, long_date(injured_on) AS injured_on, long_date(returned) AS returned
        FROM {injuries}
    )
    SELECT
        injury,
        trunc(injured_on, 'month') AS month_start,
        count(*) AS cases,
        count_if(returned IS NULL) AS open_cases,
        max(returned) AS latest_return
    FROM dated
    WHERE injured_on BETWEEN :first_day AND :last_day
    GROUP BY ALL
"""


def count_cases_per_month(
    injuries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count raw reports per injury type and month in an inclusive date range, using Spark SQL."""
    spark = injuries.sparkSession
    register_sql_functions(spark)
    query_params = {"first_day": first_day, "last_day": last_day}
    return spark.sql(CASES_PER_MONTH_SQL, args=query_params, injuries=injuries)


def summarise_injury_types(injuries: DataFrame) -> DataFrame:
    """Summarise cases, players, mean and median days missed, and recurrences within a year by type.

    Reports are deduplicated to one case per player, type and start date, keeping the longest
    duration. Each player and type therefore has at most one row per calendar day.
    """
    cases = checkpoint(
        injury_dimension(injuries)
        .filter(F.col("injured_on").isNotNull())
        .groupBy("injury", "player", "injured_on")
        .agg(F.max("days_missed").alias("days"))
    )
    previous_start = F.lag("injured_on").over(
        Window.partitionBy("injury", "player").orderBy("injured_on")
    )
    counts = (
        cases.withColumn("days_since", F.datediff("injured_on", previous_start))
        .groupBy("injury")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("days_since").isNull()).alias("player_count"),
            F.count_if(F.col("days_since") <= RECURRENCE_DAYS).alias("recurrences"),
        )
    )
    return counts.join(
        summary_with_median(cases, "days", ["injury"]), "injury", "left"
    ).select(
        "injury",
        "cases",
        "player_count",
        (F.col("sum") / F.col("count")).alias("mean_days"),
        F.col("median").alias("median_days"),
        "recurrences",
    )


def injury_months_sql(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2000, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Report injury counts per type and month."""
    return count_cases_per_month(
        read_input(spark, data_dir, schemas.INJURIES), first_day, last_day
    )


def injury_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, duration and recurrence of each injury type."""
    return summarise_injury_types(read_input(spark, data_dir, schemas.INJURIES))
