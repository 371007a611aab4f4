"""Career statistics, leaderboards and playoff performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.exact import MILLION, to_millionths
from courtmart.functions.seasons import POST, REGULAR
from courtmart.operators.ranking import prune_top_k_candidates, top_k_per_group
from courtmart.plans.silver.stat_lines import distinct_lines, lines_with_player
from courtmart.sources.inputs import read_input, spread

LEADER_MEASURES = ("pts", "reb", "ast", "stl", "blk")


def aggregate_career_stats(stats: DataFrame) -> DataFrame:
    """Compute season, team and game counts and games-weighted averages per player and phase."""
    return (
        distinct_lines(stats)
        .filter(F.col("player") != "")
        .groupBy("player", "season_phase")
        .agg(
            F.count_distinct("season").alias("season_count"),
            F.count_distinct("team_code").alias("team_count"),
            F.sum("gp").alias("games"),
            _games_weighted_mean(F.col("pts")).alias("points_per_game"),
            _games_weighted_mean(F.col("reb")).alias("rebounds_per_game"),
            _games_weighted_mean(F.col("ast")).alias("assists_per_game"),
        )
    )


def rank_season_leaders(
    stats: DataFrame, measures: Sequence[str] = LEADER_MEASURES, k: int = 10
) -> DataFrame:
    """Return the top ``k`` players by best stat line per season, phase and measure, with ties."""
    player_keys = [*schemas.PERIOD, "player"]
    leaderboard_keys = [*schemas.PERIOD, "measure_name"]
    best_values = (
        prune_top_k_candidates(
            lines_with_player(stats), schemas.PERIOD, "player", measures, k
        )
        .unpivot(player_keys, list(measures), "measure_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*leaderboard_keys, "player")
        .agg(F.max("value").alias("best_value"))
    )
    ranked = top_k_per_group(
        best_values, leaderboard_keys, "best_value", k, "leader_rank"
    )
    return ranked.select(*leaderboard_keys, "player", "best_value", "leader_rank")


def compare_playoff_scoring(stats: DataFrame) -> DataFrame:
    """Compare playoff to regular-season scoring for each player and season with both phases."""

    def col_for_phase(phase: str, column: str) -> Column:
        return F.when(F.col("season_phase") == phase, F.col(column))

    valid_games = F.when((F.col("gp") > 0) & F.col("pts").isNotNull(), F.col("gp"))
    return (
        distinct_lines(stats)
        .filter(F.col("player") != "")
        .withColumn("games", valid_games)
        .groupBy("player", "season")
        .agg(
            F.sum(col_for_phase(REGULAR, "games")).alias("regular_games"),
            F.sum(col_for_phase(POST, "games")).alias("post_games"),
            _games_weighted_mean(col_for_phase(REGULAR, "pts")).alias("regular_points"),
            _games_weighted_mean(col_for_phase(POST, "pts")).alias("post_points"),
        )
        .dropna(subset=["regular_games", "post_games"])
        .withColumn("lift", F.try_divide("post_points", "regular_points"))
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report career totals and averages for every player with stat lines."""
    return aggregate_career_stats(
        spread(read_input(spark, data_dir, schemas.PLAYER_STATS))
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten players per season and phase for each of ``LEADER_MEASURES``."""
    return rank_season_leaders(read_input(spark, data_dir, schemas.PLAYER_STATS))


def playoff_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's ratio of playoff to regular-season points per game."""
    return compare_playoff_scoring(
        spread(read_input(spark, data_dir, schemas.PLAYER_STATS))
    )


def _games_weighted_mean(measure: Column) -> Column:
    """Average a per-game measure weighted by games played, ignoring rows that lack either."""
    games = F.when((F.col("gp") > 0) & measure.isNotNull(), F.col("gp"))
    return F.sum(games * to_millionths(measure)) / MILLION / F.sum(games)
