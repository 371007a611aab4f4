"""A fact table variant that also joins salaries, awards and injuries on resolved player names."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.analysis.players.identity import get_name_variants, suggest_name_matches
from courtmart.functions.seasons import REGULAR
from courtmart.operators.joins import lookup_join
from courtmart.plans.jobs import build_from_raw
from courtmart.plans.silver import dimensions, fact
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table

logger = logging.getLogger(__name__)

GAIN_COLUMNS = {
    "salary_gained": "boolean",
    "awards_gained": "int",
    "injuries_gained": "int",
}
RESOLVED_FACT = Table(
    "silver",
    "fact_stats_resolved_names",
    {**schemas.FACT_STATS.columns, **GAIN_COLUMNS},
    schemas.PERIOD,
)


def resolved_fact_rows(
    stats: DataFrame,
    teams: DataFrame,
    seasons: DataFrame,
    salaries: DataFrame,
    awards: DataFrame,
    injuries: DataFrame,
) -> DataFrame:
    """Extend ``fact_rows`` with links from ``suggest_name_matches``, counted in ``GAIN_COLUMNS``.

    Awards and injuries with resolved names are added to the exact matches. A salary version with a
    resolved name is used only if no exact match covers the season, so a misspelling never
    double-counts a salary.
    """
    name_variants = get_name_variants(
        stats,
        salaries.withColumnRenamed("player", "player_pos"),
        awards.withColumnRenamed("player", "recipient"),
        injuries,
    )
    matches = suggest_name_matches(name_variants).select("player", "matched_player")
    matches = write_scratch_table(matches.dropna().distinct())

    # Only names without stat lines get a suggested match, so replacing them loses no exact match.
    matched_player = F.col("matched_player")
    resolved_cols = {
        "player": F.coalesce(matched_player, "player"),
        "gained": matched_player.isNotNull(),
    }
    salaries, awards, injuries = (
        lookup_join(dimension, matches, ["player"], "left").withColumns(resolved_cols)
        for dimension in (salaries, awards, injuries)
    )
    line_counts = fact.count_lines_per_season(stats)
    is_resolved = F.col("gained")
    season_salaries = fact.expand_salaries_by_season(salaries, line_counts)
    exact_salaries = season_salaries.filter(~is_resolved)
    fallback_salaries = lookup_join(
        season_salaries.filter(is_resolved),
        exact_salaries,
        fact.PLAYER_SEASON,
        "left_anti",
    )
    joined = fact.join_dimensions(
        stats,
        teams,
        seasons,
        line_counts,
        exact_salaries.unionByName(fallback_salaries),
        fact.assign_events_to_seasons(awards, injuries, seasons),
        F.count_if(is_resolved & F.isnotnull("award_sk")).alias("awards_gained"),
        F.count_if(is_resolved & F.isnotnull("injury_sk")).alias("injuries_gained"),
    )
    is_regular = (F.col("season_phase") == REGULAR).cast("int")
    total_awards_gained = F.col("awards_gained") * F.col("copies")
    return joined.fillna(
        {"gained": False, "awards_gained": 0, "injuries_gained": 0}
    ).select(
        *schemas.FACT_STATS.columns,
        is_resolved.alias("salary_gained"),
        (total_awards_gained * is_regular).cast("int").alias("awards_gained"),
        (F.col("injuries_gained") * is_regular).cast("int").alias("injuries_gained"),
    )


def count_links_gained(resolved_fact: DataFrame) -> dict[str, int]:
    """Return the sum of each column in ``GAIN_COLUMNS``."""
    totals = resolved_fact.select(
        [F.sum(F.col(name).cast("int")).alias(name) for name in GAIN_COLUMNS]
    )
    return totals.fillna(0).first().asDict()


def _write_and_log_gains(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    fact.FACT_JOB.write(warehouse, table, rows)
    logger.info("%s: %s", table, count_links_gained(warehouse.read(table)))


RESOLVED_FACT_JOB = replace(
    fact.FACT_JOB,
    name=RESOLVED_FACT.name,
    table=RESOLVED_FACT,
    compute=resolved_fact_rows,
    write=_write_and_log_gains,
)


def fact_stats_resolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the fact table with name resolution applied."""
    jobs = (*dimensions.JOBS, RESOLVED_FACT_JOB)
    return build_from_raw(spark, data_dir, jobs, RESOLVED_FACT).read(RESOLVED_FACT)
