"""Teammate relationships and roster sizes by team and season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.operators.graphs import shortest_hops_via_groups
from courtmart.plans.silver.lookups import DEFAULT_PLAYER
from courtmart.plans.silver.stat_lines import lines_with_player, with_team_name
from courtmart.sources.inputs import read_inputs

# 2^14 registers give a standard error of 0.8%, with at most 16 KB per sketch.
SKETCH_LG_K = 14


def compute_degrees_of_separation(
    stats: DataFrame, teams: DataFrame, player: str
) -> DataFrame:
    """Compute the minimum number of teammate hops from ``player`` to each player on a known team."""
    stat_lines = with_team_name(lines_with_player(stats), teams)
    return shortest_hops_via_groups(
        stat_lines, "player", ["team_code", "season"], player
    )


def estimate_roster_sizes(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Estimate distinct player counts per team and season, per team and overall.

    One HyperLogLog sketch is built per team and season; higher rollup levels merge those sketches.
    """
    grain = (
        F.when(F.col("season").isNotNull(), "season")
        .when(F.col("team_name").isNotNull(), "team")
        .otherwise("total")
    )
    return (
        with_team_name(lines_with_player(stats), teams)
        .groupBy("team_name", "season")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("player", SKETCH_LG_K).alias("sketch"),
        )
        .rollup("team_name", "season")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("player_estimate"),
        )
        .select(grain.alias("grain"), "*")
        .fillna("All")
    )


def teammate_distance(
    spark: SparkSession, data_dir: str, player: str = DEFAULT_PLAYER
) -> DataFrame:
    """Report degrees of separation from ``player`` to every other player."""
    stats, teams = read_inputs(spark, data_dir, schemas.PLAYER_STATS, schemas.TEAMS)
    return compute_degrees_of_separation(stats, teams, player)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of distinct players per team."""
    return estimate_roster_sizes(
        *read_inputs(spark, data_dir, schemas.PLAYER_STATS, schemas.TEAMS)
    )
