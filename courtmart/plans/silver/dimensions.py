"""Dimension tables, each fully rebuilt from its raw table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.names import before_comma, player_of
from courtmart.functions.seasons import season_from_end_year, season_from_range
from courtmart.functions.values import (
    read_dashed_date,
    read_long_date,
    read_money,
    read_whole_number,
)
from courtmart.operators.history import build_scd2_versions
from courtmart.operators.keys import check_key_collisions, position_key
from courtmart.operators.ordered import add_dense_key, forward_fill
from courtmart.plans.jobs import Job, run_standalone
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse


def team_dimension(teams: DataFrame) -> DataFrame:
    """Build the team dimension, with surrogate keys assigned from 1 in name order."""
    keyed_teams = add_dense_key(teams, ["team_name", "abbreviation"], "team_sk")
    return keyed_teams.select(F.col("team_sk").cast("int"), "abbreviation", "team_name")


def season_dimension(seasons: DataFrame) -> DataFrame:
    """Build the season dimension, with parsed dates and surrogate keys from 1 in season order."""
    return add_dense_key(seasons, ["season"], "season_sk").select(
        F.col("season_sk").cast("int"),
        "season",
        *(read_dashed_date(F.col(name)).alias(name) for name in schemas.SEASON_DATES),
        "season_type",
        read_whole_number(F.col("season_length_days")).alias("season_length_days"),
        "champion",
        "runner_up",
    )


def award_dimension(awards: DataFrame) -> DataFrame:
    """Build the award dimension, with one row per award received.

    Source pages list each award name only once, so it is forward-filled within the season.
    """
    filled_awards = forward_fill(
        awards, "award", by=["season"], order_by=list(schemas.SOURCE_POSITION)
    )
    return filled_awards.select(
        position_key().alias("award_sk"),
        *schemas.SOURCE_POSITION,
        before_comma(F.col("recipient")).alias("player"),
        "award",
        "stats",
        season_from_end_year(F.col("season")).alias("season"),
    )


def injury_dimension(injuries: DataFrame) -> DataFrame:
    """Return one row per injury report with parsed dates. Day counts are not recomputed."""
    return injuries.select(
        position_key().alias("injury_sk"),
        *schemas.SOURCE_POSITION,
        "player",
        "team",
        read_long_date(F.col("injured_on")).alias("injured_on"),
        read_long_date(F.col("returned")).alias("returned"),
        read_whole_number(F.col("days_missed")).alias("days_missed"),
        "injury",
    )


def salary_dimension(salaries: DataFrame) -> DataFrame:
    """Collapse yearly salary snapshots into SCD Type 2 versions, each valid for a season range.

    A new run of seasons starts only when the raw salary changes for the same raw name and position.
    A player who leaves a team and returns at the same salary therefore has overlapping versions.
    The ``salary_spells`` analysis is the strict alternative.
    """
    snapshots = salaries.select(
        *schemas.SOURCE_POSITION,
        before_comma(F.col("player_pos")).alias("player"),
        "player_pos",
        "team",
        "salary",
        season_from_range(F.col("season")).alias("season"),
    ).filter(F.col("season").isNotNull())
    versions = build_scd2_versions(
        snapshots,
        key="player",
        period="season",
        tracked="salary",
        carried=["team"],
        position=list(schemas.SOURCE_POSITION),
        compared_within=["player_pos"],
        aggregates=[F.min(position_key()).alias("salary_sk")],
    )
    return versions.select(
        "salary_sk",
        "player",
        "team",
        read_money(F.col("salary")).alias("salary"),
        "start_season",
        "end_season",
        snapshots.agg(F.max("season")).scalar().alias("current_season"),
    )


def player_dimension(stats: DataFrame) -> DataFrame:
    """Return one row per player name in ``stats``, with surrogate keys from 1 in name order."""
    players = (
        stats.select(player_of(F.col("player_team")).alias("player"), "season")
        .filter(F.col("player") != "")
        .groupBy("player")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count("*").alias("line_count"),
        )
    )
    return add_dense_key(players, ["player"], "player_sk")


def _make_position_keyed_job(
    dimension: Table, raw_table: Table, compute: Callable, key_col: str
) -> Job:
    def write_and_check_keys(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
        warehouse.replace(table, df)
        check_key_collisions(warehouse.read(table), key_col)

    return Job(dimension.name, dimension, (raw_table,), compute, write_and_check_keys)


TEAMS_JOB = Job("dim_teams", schemas.DIM_TEAMS, (schemas.TEAMS,), team_dimension)
SEASONS_JOB = Job(
    "dim_seasons", schemas.DIM_SEASONS, (schemas.SEASONS,), season_dimension
)
AWARDS_JOB = _make_position_keyed_job(
    schemas.DIM_AWARDS, schemas.AWARDS, award_dimension, "award_sk"
)
INJURIES_JOB = _make_position_keyed_job(
    schemas.DIM_INJURIES, schemas.INJURIES, injury_dimension, "injury_sk"
)
SALARY_JOB = _make_position_keyed_job(
    schemas.DIM_SALARY, schemas.SALARIES, salary_dimension, "salary_sk"
)
PLAYERS_JOB = Job(
    "dim_players", schemas.DIM_PLAYERS, (schemas.PLAYER_STATS,), player_dimension
)

# Jobs for the dimensions that the fact table references.
JOBS = (TEAMS_JOB, SEASONS_JOB, AWARDS_JOB, INJURIES_JOB, SALARY_JOB)


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the team dimension job and return the stored table."""
    return run_standalone(spark, data_dir, TEAMS_JOB)


def dim_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the season dimension job and return the stored table."""
    return run_standalone(spark, data_dir, SEASONS_JOB)


def dim_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the award dimension job and return the stored table."""
    return run_standalone(spark, data_dir, AWARDS_JOB)


def dim_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the injury dimension job and return the stored table."""
    return run_standalone(spark, data_dir, INJURIES_JOB)


def dim_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SCD Type 2 salary dimension job and return the stored table."""
    return run_standalone(spark, data_dir, SALARY_JOB)


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the player dimension job and return the stored table."""
    return run_standalone(spark, data_dir, PLAYERS_JOB)
