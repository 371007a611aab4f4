"""Player lookups against the stored star schema, by exact name match."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.operators.joins import lookup_join
from courtmart.plans.silver.fact import PLAYER_SEASON, build_star_schema
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

DEFAULT_PLAYER = "Tavlo Quenmarrick"


def salary_versions_of(warehouse: Warehouse, player: str) -> DataFrame:
    """Return the player's salary versions, including overlapping ones."""
    return (
        warehouse.read(schemas.DIM_SALARY)
        .filter(F.col("player") == player)
        .drop("salary_sk")
    )


def stat_lines_of(warehouse: Warehouse, player: str) -> DataFrame:
    """Return the player's fact rows, latest season first."""
    dimension_cols = ["team_sk", "salary", "award_count", "injury_count"]
    return (
        warehouse.read(schemas.FACT_STATS)
        .filter(F.col("player") == player)
        .select("player", *schemas.PERIOD, *dimension_cols, "pos", *schemas.MEASURES)
        .orderBy(F.desc("season"))
    )


def dossiers(warehouse: Warehouse, player: str | None = None) -> DataFrame:
    """Summarise teams, salary, awards and injuries per season, for one player or all players.

    Both season phases are combined. A dimension row counts once, regardless of how many fact rows
    reference it.
    """
    player_filter = F.col("player") != ""
    if player is not None:
        player_filter &= F.col("player") == player
    fact = warehouse.read(schemas.FACT_STATS).filter(player_filter)

    def join_dimension(
        df: DataFrame, dimension: Table, key_col: str, *columns: str
    ) -> DataFrame:
        dimension_df = warehouse.read(dimension).select(key_col, *columns)
        return lookup_join(df, dimension_df, [key_col], "left").drop(key_col)

    def explode_keys(array_col: str, key_col: str) -> DataFrame:
        return fact.select(
            *PLAYER_SEASON, F.explode(F.array_distinct(array_col)).alias(key_col)
        )

    def collect_sorted_set(column: str) -> Column:
        return F.sort_array(F.collect_set(column))

    lines = fact.select(*PLAYER_SEASON, "salary_sk", "team_sk", "season_sk")
    lines = join_dimension(lines, schemas.DIM_SALARY, "salary_sk", "salary")
    lines = join_dimension(lines, schemas.DIM_TEAMS, "team_sk", "team_name")
    lines = join_dimension(lines, schemas.DIM_SEASONS, "season_sk", "champion")
    # Only injuries need deduplication: duplicates inflate the sum of days, but not a set or a max.
    injuries = explode_keys("injury_sks", "injury_sk").distinct()
    union_inputs = [
        lines,
        join_dimension(
            explode_keys("award_sks", "award_sk"),
            schemas.DIM_AWARDS,
            "award_sk",
            "award",
        ),
        join_dimension(
            injuries, schemas.DIM_INJURIES, "injury_sk", "injury", "days_missed"
        ),
    ]
    is_champion = F.array_contains(collect_sorted_set("team_name"), F.max("champion"))
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), union_inputs
        )
        .groupBy(*PLAYER_SEASON)
        .agg(
            collect_sorted_set("team_name").alias("team_names"),
            F.max("salary").alias("top_salary"),
            collect_sorted_set("award").alias("award_names"),
            collect_sorted_set("injury").alias("injury_types"),
            F.coalesce(F.sum("days_missed"), F.lit(0)).alias("injury_days"),
            is_champion.eqNullSafe(True).alias("on_champion_team"),
        )
    )


def player_dossiers(
    spark: SparkSession, data_dir: str, player: str | None = None
) -> DataFrame:
    """Build the star schema and return season summaries for one player or all players."""
    return dossiers(build_star_schema(spark, data_dir, schemas.FACT_STATS), player)


def player_salary_lookup(
    spark: SparkSession, data_dir: str, player: str = DEFAULT_PLAYER
) -> DataFrame:
    """Build the salary dimension and return the player's salary versions."""
    return salary_versions_of(
        build_star_schema(spark, data_dir, schemas.DIM_SALARY), player
    )


def player_stats_lookup(
    spark: SparkSession, data_dir: str, player: str = DEFAULT_PLAYER
) -> DataFrame:
    """Build the fact table and return the player's rows."""
    return stat_lines_of(build_star_schema(spark, data_dir, schemas.FACT_STATS), player)
