"""Player salary history (SCD Type 2), with one salary per season and non-overlapping periods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.names import before_comma
from courtmart.functions.seasons import (
    is_consecutive_range,
    previous_season_label,
    season_from_range,
    start_year,
)
from courtmart.functions.values import MONEY_TYPE, read_money
from courtmart.operators.history import find_consecutive_runs
from courtmart.sources.inputs import read_input
from courtmart.sources.merges import rewrite_partitions
from courtmart.sources.tables import Table, text_columns
from courtmart.sources.warehouse import Warehouse

CONTRACT_COLUMNS = ["player", "team", "salary"]

# Partitioned by end season, so merging a new season rewrites only the periods it can extend.
SALARY_HISTORY = Table(
    "silver",
    "salary_history",
    {
        **text_columns("player", "team"),
        "salary": MONEY_TYPE,
        **text_columns("start_season", "end_season"),
    },
    partition_by=("end_season",),
)


def parse_valid_salaries(salaries: DataFrame) -> DataFrame:
    """Parse raw salary rows, keeping those with a valid amount and season."""
    return (
        salaries.filter(is_consecutive_range(F.col("season")))
        .select(
            *schemas.SOURCE_POSITION,
            before_comma(F.col("player_pos")).alias("player"),
            season_from_range(F.col("season")).alias("season"),
            "team",
            read_money(F.col("salary")).alias("salary"),
        )
        .filter(F.col("salary").isNotNull())
    )


def contract_precedence() -> Column:
    """Return a sort key whose maximum is the highest salary, then the earliest source position."""
    return F.struct("salary", *map(F.bitwise_not, schemas.SOURCE_POSITION))


def select_primary_contracts(salaries: DataFrame) -> DataFrame:
    """Select the highest-paid contract per player and season; multiple contracts are not summed."""
    return (
        parse_valid_salaries(salaries)
        .groupBy("player", "season")
        .agg(
            F.max_by("team", contract_precedence()).alias("team"),
            F.max("salary").alias("salary"),
        )
    )


def with_previous_season_values(contracts: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_<column>`` values from the player's most recent earlier season.

    Expects the output of ``select_primary_contracts``, which has one row per player and season, so
    window partitions stay small even for skewed player names.
    """
    window = Window.partitionBy("player").orderBy("season")
    return contracts.withColumns(
        {f"previous_{name}": F.lag(name).over(window) for name in columns}
    )


def compute_salary_changes(salaries: DataFrame) -> DataFrame:
    """Return each player's salary per season and the change since their previous paid season."""
    contracts = with_previous_season_values(
        select_primary_contracts(salaries), "season", "salary"
    )
    return contracts.withColumn(
        "salary_change", F.col("salary") - F.col("previous_salary")
    )


def build_contract_periods(contracts: DataFrame) -> DataFrame:
    """Group primary contracts into periods of consecutive seasons with the same team and salary."""
    return find_consecutive_runs(
        contracts, CONTRACT_COLUMNS, "season", start_year(F.col("season"))
    )


def with_current_flag(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add ``is_current``, true for periods ending in the latest season.

    The latest season is the maximum of the first column of ``seasons``.
    """
    latest_season = seasons.agg(F.max(seasons.columns[0])).scalar()
    return history.withColumn("is_current", F.col("end_season") == latest_season)


def initialise_history(warehouse: Warehouse, contracts: DataFrame) -> None:
    """Overwrite the history with periods built from primary contracts, as the base for merges."""
    warehouse.replace(SALARY_HISTORY, build_contract_periods(contracts))


def merge_season(warehouse: Warehouse, season: str, contracts: DataFrame) -> None:
    """Merge one season of primary contracts into the stored history.

    Seasons must be merged in chronological order. A period that ended in the previous season with
    the same team and salary is extended; any other contract starts a new period. Players whose
    history already covers the season are skipped, so the merge is idempotent.
    """
    previous_season = previous_season_label(season)
    covers_season = F.lit(season).between(F.col("start_season"), F.col("end_season"))

    def upsert_periods(existing: DataFrame) -> DataFrame:
        already_merged = warehouse.read(SALARY_HISTORY).filter(covers_season)
        new_contracts = contracts.filter(F.col("season") == season).join(
            already_merged, "player", "left_anti"
        )
        new_periods = new_contracts.withColumns(
            {"start_season": F.col("season"), "end_season": F.col("season")}
        )
        return (
            existing.unionByName(new_periods.select(*existing.columns))
            .groupBy(*CONTRACT_COLUMNS)
            .agg(
                F.min("start_season").alias("start_season"),
                F.max("end_season").alias("end_season"),
            )
        )

    rewrite_partitions(
        warehouse, SALARY_HISTORY, [previous_season, season], upsert_periods
    )


def read_history_with_merge_actions(
    warehouse: Warehouse, merged_seasons: list[str]
) -> DataFrame:
    """Read the history and label each period with its merge action for ``merged_seasons``."""
    history = warehouse.read(SALARY_HISTORY)
    merge_action = (
        F.when(F.col("start_season").isin(merged_seasons), "inserted")
        .when(F.col("end_season").isin(merged_seasons), "extended")
        .otherwise("kept")
    )
    flagged = with_current_flag(history, history.select("end_season"))
    return flagged.withColumn("merge_result", merge_action)


def season_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one salary per player and season, with the change from the previous salary."""
    return compute_salary_changes(read_input(spark, data_dir, schemas.SALARIES))


def salary_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SCD Type 2 history of each player's team and salary."""
    salaries = read_input(spark, data_dir, schemas.SALARIES)
    seasons = parse_valid_salaries(salaries).select("season")
    return with_current_flag(
        build_contract_periods(select_primary_contracts(salaries)), seasons
    )
