"""Entity resolution for player names.

The sources spell names differently, and the fact table joins on exact name matches only.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.names import before_comma, folded_name, player_of
from courtmart.operators.graphs import connected_components
from courtmart.operators.joins import lookup_join
from courtmart.operators.spelling import build_one_edit_edges
from courtmart.sources.inputs import read_inputs
from courtmart.sources.tables import Table
from courtmart.storage import write_scratch_table

NAME_SOURCES = (
    schemas.PLAYER_STATS,
    schemas.SALARIES,
    schemas.AWARDS,
    schemas.INJURIES,
)
# Shorter names at edit distance 1 too often belong to different people.
MIN_TYPO_LENGTH = 10


def get_name_variants(
    stats: DataFrame, salaries: DataFrame, awards: DataFrame, injuries: DataFrame
) -> DataFrame:
    """Return each distinct ``player`` with its ``sources``, ``stat_lines`` and ``folded_name``."""

    def select_mentions(df: DataFrame, table: Table, name_col: Column) -> DataFrame:
        return df.select(name_col.alias("player"), F.lit(table.name).alias("source"))

    source_mentions = [
        select_mentions(stats, schemas.PLAYER_STATS, player_of(F.col("player_team"))),
        select_mentions(salaries, schemas.SALARIES, before_comma(F.col("player_pos"))),
        select_mentions(awards, schemas.AWARDS, before_comma(F.col("recipient"))),
        select_mentions(injuries, schemas.INJURIES, F.col("player")),
    ]
    source_labels = [
        F.when(F.bool_or(F.col("source") == t.name), t.name) for t in NAME_SOURCES
    ]
    return write_scratch_table(
        reduce(DataFrame.unionByName, source_mentions)
        .filter(F.col("player") != "")
        .groupBy("player")
        .agg(
            F.array_compact(F.array(*source_labels)).alias("sources"),
            F.count_if(F.col("source") == schemas.PLAYER_STATS.name).alias(
                "stat_lines"
            ),
        )
        .withColumn("folded_name", folded_name(F.col("player")))
    )


def suggest_name_matches(names: DataFrame) -> DataFrame:
    """Suggest a player for each name variant that has no stat lines.

    Candidates share the variant's normalised name; the one with the most stat lines is selected.
    """
    candidates = (
        names.filter(F.col("stat_lines") > 0)
        .groupBy("folded_name")
        .agg(
            F.count("*").alias("candidate_count"),
            F.min_by("player", F.struct(-F.col("stat_lines"), "player")).alias(
                "matched_player"
            ),
        )
    )
    unmatched = names.filter(F.col("stat_lines") == 0).select(
        F.explode("sources").alias("source_table"), "player", "folded_name"
    )
    return lookup_join(unmatched, candidates, ["folded_name"], "left").fillna(
        0, "candidate_count"
    )


def cluster_name_variants(
    names: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Cluster names whose normalised forms match or are transitively linked at edit distance 1."""
    long_names = names.filter(F.length("folded_name") >= min_typo_length).select(
        "folded_name"
    )
    components = connected_components(
        build_one_edit_edges(long_names.distinct(), "folded_name")
    )
    members = lookup_join(
        names,
        components.withColumnRenamed("node", "folded_name"),
        ["folded_name"],
        "left",
    ).select("player", F.coalesce("root", "folded_name").alias("cluster"))
    clusters = members.groupBy("cluster").agg(
        F.min("player").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["cluster"]).drop("cluster")


def player_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salary, award and injury names that match no stat line, with suggested matches."""
    return suggest_name_matches(
        get_name_variants(*read_inputs(spark, data_dir, *NAME_SOURCES))
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name variant cluster for every player name in the four sources."""
    return cluster_name_variants(
        get_name_variants(*read_inputs(spark, data_dir, *NAME_SOURCES))
    )
