"""Player award history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.seasons import start_year
from courtmart.operators.history import find_consecutive_runs
from courtmart.plans.silver.dimensions import award_dimension
from courtmart.sources.inputs import read_input


def find_winning_streaks(awards: DataFrame) -> DataFrame:
    """Find runs of consecutive winning seasons per player and award, including single wins."""
    wins = (
        award_dimension(awards).select("player", "award", "season").dropna().distinct()
    )
    return find_consecutive_runs(
        wins, ["player", "award"], "season", start_year(F.col("season"))
    )


def award_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report winning streaks per player and award."""
    return find_winning_streaks(read_input(spark, data_dir, schemas.AWARDS))
