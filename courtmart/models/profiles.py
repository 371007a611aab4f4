"""Shared model features: regular-season averages per player and season."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.exact import MILLION, to_millionths
from courtmart.functions.seasons import REGULAR
from courtmart.plans.silver.stat_lines import lines_with_player
from courtmart.storage import write_scratch_table

OUTPUT_MEASURES = ("mins", "pts", "reb", "ast")
STYLE_MEASURES = ("pts", "reb", "ast", "stl", "blk")
FIRST_PREDICTED_SEASON = "2020_21"


def build_season_profiles(stats: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Average each measure over regular-season stat lines, per player and season.

    Profiles with a null mean are dropped. Sums are exact, so equal lines give equal profiles.
    """

    def exact_mean(measure: str) -> Column:
        return (F.avg(to_millionths(F.col(measure))) / MILLION).alias(measure)

    return (
        lines_with_player(stats)
        .filter(F.col("season_phase") == REGULAR)
        .groupBy("player", "season")
        .agg(*map(exact_mean, measures))
        .dropna()
    )


def build_style_vectors(stats: DataFrame) -> DataFrame:
    """Standardise the style measures into a ``vector`` of z-scores; constant measures become 0."""
    profiles = write_scratch_table(build_season_profiles(stats, STYLE_MEASURES))
    summary_stats = profiles.select(
        [
            F.struct(F.avg(m), F.stddev_pop(m), F.min(m) < F.max(m))
            for m in STYLE_MEASURES
        ]
    ).first()
    z_scores = [
        (F.col(measure) - mean) / stddev if has_variance else F.lit(0.0)
        for measure, (mean, stddev, has_variance) in zip(STYLE_MEASURES, summary_stats)
    ]
    return profiles.select("player", "season", F.array(*z_scores).alias("vector"))
