"""Player transfers between teams, inferred from salary records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.analysis.salaries.history import (
    select_primary_contracts,
    with_previous_season_values,
)
from courtmart.operators.graphs import page_rank
from courtmart.operators.joins import lookup_join
from courtmart.sources.inputs import read_inputs
from courtmart.storage import checkpoint


def aggregate_team_transfers(salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate transfers between successive paid seasons for each ordered pair of known teams."""
    transfers = with_previous_season_values(
        select_primary_contracts(salaries), "team", "salary"
    ).select(
        "player",
        F.col("previous_team").alias("from_team"),
        F.col("team").alias("to_team"),
        (F.col("salary") - F.col("previous_salary")).alias("change"),
    )
    for join_key in ("from_team", "to_team"):
        transfers = lookup_join(
            transfers,
            teams.select(F.col("team_name").alias(join_key)),
            [join_key],
            "left_semi",
        )
    return (
        transfers.filter(F.col("from_team") != F.col("to_team"))
        .groupBy("from_team", "to_team")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("player").alias("player_count"),
            F.count_if(F.col("change") > 0).alias("raise_count"),
            F.sum("change").alias("total_salary_change"),
        )
    )


def compute_team_pagerank(salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's PageRank on the transfer graph.

    A team scores highly if it attracts players from teams that themselves attract many players.
    """
    edges = checkpoint(
        aggregate_team_transfers(salaries, teams).select(
            F.col("from_team").alias("source"),
            F.col("to_team").alias("target"),
            F.col("move_count").alias("weight"),
        )
    )

    def sum_edge_weights(node_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(F.col(node_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(teams.select(F.col("team_name").alias("node")), edges)
        .join(sum_edge_weights("target", "moves_in"), "node", "left")
        .join(sum_edge_weights("source", "moves_out"), "node", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .withColumnsRenamed({"node": "team_name", "score": "pull_score"})
    )


def team_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfers and the associated salary changes for each pair of teams."""
    return aggregate_team_transfers(
        *read_inputs(spark, data_dir, schemas.SALARIES, schemas.TEAMS)
    )


def team_pull_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how strongly each team attracts players, measured by PageRank over transfers."""
    return compute_team_pagerank(
        *read_inputs(spark, data_dir, schemas.SALARIES, schemas.TEAMS)
    )
