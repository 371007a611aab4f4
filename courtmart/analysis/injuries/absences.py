"""Player absences derived from injury dates.

The fact table uses reported day counts. These reports use the dates instead: an injury covers the
days from ``injured_on`` (inclusive) to ``returned`` (exclusive).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.analysis.salaries.history import select_primary_contracts
from courtmart.functions.values import read_dashed_date
from courtmart.operators.intervals import (
    merge_intervals,
    count_open_intervals_per_day,
    overlap_join,
)
from courtmart.operators.joins import lookup_join
from courtmart.plans.silver.dimensions import injury_dimension
from courtmart.sources.inputs import read_input, read_inputs


def merge_injury_absences(injuries: DataFrame) -> DataFrame:
    """Merge each player's overlapping, adjacent and duplicate reports into continuous absences."""
    daily_reports = _aggregate_by_start_date(
        injuries, ["player", "injury"], F.count("*").alias("reports")
    )
    injury_types = F.sort_array(F.collect_set("injury"))
    aggregates = [
        F.sum("reports").alias("report_count"),
        injury_types.alias("injury_types"),
    ]
    return merge_intervals(
        daily_reports, ["player"], "injured_on", "returned", aggregates
    ).select(
        "player",
        F.col("injured_on").alias("out_from"),
        F.col("returned").alias("back_on"),
        F.datediff("returned", "injured_on").alias("days_out"),
        "report_count",
        "injury_types",
    )


def compute_injury_days_by_season(injuries: DataFrame, seasons: DataFrame) -> DataFrame:
    """Allocate each injury's days to the seasons it overlaps."""
    starts_before = F.col("injured_on") < F.col("season_start")
    ends_after = F.col("returned") > F.col("season_end")
    return _join_overlapping_seasons(
        _filter_closed_injuries(injuries), _get_season_bounds(seasons)
    ).select(
        *schemas.SOURCE_POSITION,
        "season",
        "player",
        "injury",
        "days_in_season",
        (starts_before & ends_after).alias("spans_season"),
    )


def salary_lost(
    salaries: DataFrame, injuries: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Compute salary lost to injury per team and season, prorated by each player's days out."""
    season_bounds = _get_season_bounds(seasons)
    days_out = (
        _join_overlapping_seasons(
            _merge_injury_intervals(injuries, ["player"]), season_bounds
        )
        .groupBy("player", "season")
        .agg(F.sum("days_in_season").alias("days"))
    )
    days = F.coalesce("days", F.lit(0))
    totals = (
        select_primary_contracts(salaries)
        .join(days_out, ["player", "season"], "left")
        .groupBy(F.col("team").alias("team_name"), "season")
        .agg(
            F.count("*").alias("paid_players"),
            F.count("days").alias("injured_players"),
            F.sum(days).alias("days_out"),
            F.sum("salary").alias("payroll"),
            F.sum(F.col("salary") * days).cast("double").alias("salary_days"),
        )
    )
    season_length = (F.datediff("season_end", "season_start") + 1).alias("length")
    known_team_totals = lookup_join(totals, teams, ["team_name"], "left_semi")
    return (
        lookup_join(
            known_team_totals, season_bounds.select("season", season_length), ["season"]
        )
        .withColumn("salary_lost", F.col("salary_days") / F.col("length"))
        .drop("salary_days", "length")
    )


def count_players_out_per_day(injuries: DataFrame, teams: DataFrame) -> DataFrame:
    """Count injured players per day for each team in ``teams``."""
    known_teams = teams.select(F.col("team_name").alias("team"))
    absences = _merge_injury_intervals(
        lookup_join(injuries, known_teams, ["team"], "left_semi"), ["team", "player"]
    )
    daily_counts = count_open_intervals_per_day(
        absences, ["team"], "injured_on", "returned"
    )
    return daily_counts.toDF("team_name", "calendar_day", "players_out")


def injury_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's continuous absences."""
    return merge_injury_absences(read_input(spark, data_dir, schemas.INJURIES))


def injury_days_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days missed per injury and season, including seasons the injury spans entirely."""
    return compute_injury_days_by_season(
        *read_inputs(spark, data_dir, schemas.INJURIES, schemas.SEASONS)
    )


def salary_lost_to_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the salary paid for days lost to injury, per team and season."""
    tables = (schemas.SALARIES, schemas.INJURIES, schemas.TEAMS, schemas.SEASONS)
    return salary_lost(*read_inputs(spark, data_dir, *tables))


def injured_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count of injured players per team."""
    return count_players_out_per_day(
        *read_inputs(spark, data_dir, schemas.INJURIES, schemas.TEAMS)
    )


def _filter_closed_injuries(injuries: DataFrame) -> DataFrame:
    """Keep reports where both dates parse and the return date is after the injury date."""
    return injury_dimension(injuries).filter(F.col("returned") > F.col("injured_on"))


def _aggregate_by_start_date(
    injuries: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one interval per group and start date, bounding group size for skewed keys."""
    latest_return = F.max("returned").alias("returned")
    return (
        _filter_closed_injuries(injuries)
        .groupBy(*group_cols, "injured_on")
        .agg(latest_return, *aggregates)
    )


def _merge_injury_intervals(
    injuries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return merge_intervals(
        _aggregate_by_start_date(injuries, group_cols),
        group_cols,
        "injured_on",
        "returned",
    )


def _get_season_bounds(seasons: DataFrame) -> DataFrame:
    bounds = (
        read_dashed_date(F.col(name)).alias(name) for name in schemas.SEASON_BOUNDS
    )
    return seasons.select("season", *bounds).filter(
        F.col("season_start") <= F.col("season_end")
    )


def _join_overlapping_seasons(
    intervals: DataFrame, season_bounds: DataFrame
) -> DataFrame:
    start = F.col("injured_on")
    end = F.date_sub("returned", 1)
    overlap_days = (
        F.datediff(F.least(end, "season_end"), F.greatest(start, "season_start")) + 1
    )
    overlaps = overlap_join(
        intervals, (start, end), season_bounds, schemas.SEASON_BOUNDS
    )
    return overlaps.withColumn("days_in_season", overlap_days)
