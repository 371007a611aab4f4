"""The seven reporting marts.

Fact rows are equally weighted and both phases are aggregated together, so a player who reached the
playoffs counts twice in a team's averages. Rows with unknown teams are excluded from the team
marts. Tables are stored unordered; ``read_mart`` returns a mart sorted in report order.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.exact import rounded_mean, rounded_quotient
from courtmart.operators.joins import key_array_join, lookup_join
from courtmart.operators.ranking import top_k_groups
from courtmart.plans.jobs import Job, build_from_raw
from courtmart.plans.silver import dimensions
from courtmart.plans.silver.fact import FACT_JOB
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import read_text_file, write_scratch_table, write_text_file

# Report sort columns per mart, each descending with nulls last.
REPORT_ORDER = {
    schemas.TEAM_BASIC_STATS: ("avg_player_points_per_game", "season"),
    schemas.MVP_STATS: ("season",),
    schemas.SALARIES_STATS: ("season", "max_salary"),
    schemas.DAYS_MISSED_BY_TEAM: ("avg_days_missed_by_player",),
    schemas.MOST_INJURED_TEAMS: ("season", "avg_days_missed_by_player"),
}


@dataclass(frozen=True)
class MartSettings:
    """The sizes of the three top-k marts, and the inclusive season range of the injury mart.

    Settings are persisted in the warehouse and reused by later builds and reloads.
    """

    scoring_teams: int = 7
    paying_teams: int = 15
    injured_teams: int = 10
    first_season: str = "2019_20"
    last_season: str = "2023_24"

    @classmethod
    def of(cls, warehouse: Warehouse) -> Self:
        """Load the warehouse's stored settings, falling back to the defaults."""
        return cls(
            **json.loads(
                read_text_file(warehouse.spark, warehouse.notes_path("marts")) or "{}"
            )
        )

    def store(self, warehouse: Warehouse) -> None:
        """Persist these settings in the warehouse."""
        write_text_file(
            warehouse.spark, warehouse.notes_path("marts"), json.dumps(asdict(self))
        )

    def applied_to(self, job: Job) -> Job:
        """Return a copy of the job with the relevant settings bound to its compute function."""
        season_range = {
            "first_season": self.first_season,
            "last_season": self.last_season,
        }
        kwargs_by_table = {
            schemas.MOST_SCORING_TEAMS: {"k": self.scoring_teams},
            schemas.SALARIES_RUNAWAY: {"k": self.paying_teams},
            schemas.MOST_INJURED_TEAMS: {"k": self.injured_teams, **season_range},
        }
        return replace(
            job, compute=partial(job.compute, **kwargs_by_table.get(job.table, {}))
        )


def team_averages(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute average player points, minutes and assists per team and season."""
    averages = fact.groupBy("team_sk", "season").agg(
        rounded_mean(F.col("pts"), 2).alias("avg_player_points_per_game"),
        rounded_mean(F.col("mins"), 2).alias("avg_player_minutes_per_game"),
        rounded_mean(F.col("ast"), 2).alias("avg_player_assist_per_game"),
    )
    return _with_team_name(averages, teams).select(*schemas.TEAM_BASIC_STATS.columns)


def top_scoring_teams(
    averages: DataFrame, k: int = MartSettings.scoring_teams
) -> DataFrame:
    """Return all seasons of the top ``k`` teams by average player points."""
    return top_k_groups(averages, "team_name", "avg_player_points_per_game", k)


def award_winner_lines(
    fact: DataFrame, awards: DataFrame, award: str = "MVP"
) -> DataFrame:
    """Return the regular-season stat lines of the winners of ``award`` (exact match)."""
    winners = awards.filter(F.col("award") == award).select("award_sk", "award")
    return key_array_join(fact, "award_sks", winners, "award_sk").select(
        "player",
        "pos",
        F.col("gp").alias("games_played"),
        F.col("pts").alias("points"),
        F.col("mins").alias("minutes_per_game"),
        F.col("ast").alias("assists_per_game"),
        F.col("reb").alias("rebounds_per_game"),
        F.col("dd2").alias("double_double"),
        F.col("td3").alias("triple_double"),
        "season",
        "award",
    )


def team_salaries(fact: DataFrame, salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum salary per team and season.

    The result has one row for each fact row with the maximum salary. The team comes from the stat
    line, not the salary list.
    """
    amounts = salaries.select("salary_sk", "salary").filter(F.col("salary").isNotNull())
    with_salary = lookup_join(
        fact.select("team_sk", "season", "salary_sk"), amounts, ["salary_sk"]
    )
    summary = with_salary.groupBy("team_sk", "season").agg(
        rounded_quotient(F.sum("salary"), F.count("*"), 2)
        .cast("decimal(13,2)")
        .alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    candidates = fact.withColumnsRenamed(
        {"salary": "max_salary", "player": "best_paid_player"}
    )
    # Materialize the summary so Spark knows its size and can join without shuffling the fact table.
    summary = write_scratch_table(_with_team_name(summary, teams))
    best_paid = lookup_join(candidates, summary, ["team_sk", "season", "max_salary"])
    return best_paid.select(*schemas.SALARIES_STATS.columns)


def top_paying_teams(
    salaries: DataFrame, k: int = MartSettings.paying_teams
) -> DataFrame:
    """Return the salary history of the top ``k`` teams by average maximum salary."""
    return top_k_groups(salaries, "team_name", "max_salary", k)


def injury_days_per_player(
    fact: DataFrame, injuries: DataFrame, seasons: DataFrame, teams: DataFrame
) -> DataFrame:
    """Average reported injury days over all players, injured or not, per team and calendar season."""
    keys = ["team_sk", "season_sk"]
    reports = injuries.select("injury_sk", "days_missed")
    days = (
        key_array_join(
            fact.select(*keys, "injury_sks"), "injury_sks", reports, "injury_sk"
        )
        .groupBy(*keys)
        .agg(F.sum("days_missed").alias("days"))
    )
    team_sizes = fact.groupBy(*keys).agg(F.count_distinct("player").alias("players"))
    average = rounded_quotient(F.coalesce("days", F.lit(0)), F.col("players"), 1).cast(
        "double"
    )
    averages = team_sizes.join(days, keys, "left").withColumn(
        "avg_days_missed_by_player", average
    )
    enriched = lookup_join(_with_team_name(averages, teams), seasons, ["season_sk"])
    return enriched.select(*schemas.DAYS_MISSED_BY_TEAM.columns)


def top_injured_teams(
    days: DataFrame,
    first_season: str = MartSettings.first_season,
    last_season: str = MartSettings.last_season,
    k: int = MartSettings.injured_teams,
) -> DataFrame:
    """Return the rows of the top ``k`` teams by days missed per player within a season range."""
    in_range = days.filter(F.col("season").between(first_season, last_season))
    return top_k_groups(in_range, "team_name", "avg_days_missed_by_player", k)


def _with_team_name(df: DataFrame, teams: DataFrame) -> DataFrame:
    return lookup_join(df, teams.select("team_sk", "team_name"), ["team_sk"])


def _mart_job(mart: Table, compute: Callable[..., DataFrame], *inputs: Table) -> Job:
    return Job(mart.name, mart, inputs, compute)


TEAM_MART_JOB = _mart_job(
    schemas.TEAM_BASIC_STATS, team_averages, schemas.FACT_STATS, schemas.DIM_TEAMS
)
TOP_K_JOBS = (
    _mart_job(schemas.MOST_SCORING_TEAMS, top_scoring_teams, schemas.TEAM_BASIC_STATS),
    _mart_job(schemas.SALARIES_RUNAWAY, top_paying_teams, schemas.SALARIES_STATS),
    _mart_job(
        schemas.MOST_INJURED_TEAMS, top_injured_teams, schemas.DAYS_MISSED_BY_TEAM
    ),
)
JOBS = (
    TEAM_MART_JOB,
    _mart_job(
        schemas.MVP_STATS, award_winner_lines, schemas.FACT_STATS, schemas.DIM_AWARDS
    ),
    _mart_job(
        schemas.SALARIES_STATS,
        team_salaries,
        schemas.FACT_STATS,
        schemas.DIM_SALARY,
        schemas.DIM_TEAMS,
    ),
    _mart_job(
        schemas.DAYS_MISSED_BY_TEAM,
        injury_days_per_player,
        schemas.FACT_STATS,
        schemas.DIM_INJURIES,
        schemas.DIM_SEASONS,
        schemas.DIM_TEAMS,
    ),
    *TOP_K_JOBS,
)


def read_mart(warehouse: Warehouse, mart: Table) -> DataFrame:
    """Read a mart, sorted in report order if one is defined."""
    df = warehouse.read(mart)
    return df.orderBy(*map(F.desc, REPORT_ORDER[mart])) if mart in REPORT_ORDER else df


def build_marts(spark: SparkSession, data_dir: str, *marts: Table) -> Warehouse:
    """Return a scratch warehouse with the given marts built from the raw tables in ``data_dir``."""
    return build_from_raw(spark, data_dir, (*dimensions.JOBS, FACT_JOB, *JOBS), *marts)


def team_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of average player points, minutes and assists per team and season."""
    return _build_and_read_mart(spark, data_dir, schemas.TEAM_BASIC_STATS)


def most_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of the seven highest-scoring teams."""
    return _build_and_read_mart(spark, data_dir, schemas.MOST_SCORING_TEAMS)


def mvp_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of MVP winners' regular-season stat lines."""
    return _build_and_read_mart(spark, data_dir, schemas.MVP_STATS)


def salaries_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of salary statistics and best-paid players per team and season."""
    return _build_and_read_mart(spark, data_dir, schemas.SALARIES_STATS)


def salaries_runaway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of the fifteen teams with the highest maximum salaries."""
    return _build_and_read_mart(spark, data_dir, schemas.SALARIES_RUNAWAY)


def days_missed_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of injury days per player for each team and season."""
    return _build_and_read_mart(spark, data_dir, schemas.DAYS_MISSED_BY_TEAM)


def most_injured_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of the ten teams with the most days missed per player over five seasons."""
    return _build_and_read_mart(spark, data_dir, schemas.MOST_INJURED_TEAMS)


def _build_and_read_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    return read_mart(build_marts(spark, data_dir, mart), mart)
