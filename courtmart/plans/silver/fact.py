"""The fact table: each stat line with its team, season, salary version, awards and injuries."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.seasons import REGULAR
from courtmart.operators.intervals import endpoint_join
from courtmart.operators.joins import key_array_join, lookup_join, explode_valid_periods
from courtmart.operators.keys import add_partitioned_key, position_key
from courtmart.operators.scans import detect_skewed_keys
from courtmart.plans.jobs import Job, build_from_raw
from courtmart.plans.silver import dimensions
from courtmart.plans.silver.stat_lines import (
    pack_cells,
    parse_compressed_cells,
    compress_cells,
    unpack_cells,
)
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table

PLAYER_SEASON = ["player", "season"]


def count_lines_per_season(stats: DataFrame) -> dict[str, int]:
    """Return the number of raw stat lines in each season."""
    # Safe to collect: the fact is partitioned by season, so the catalog already tracks each one.
    return dict(sorted(stats.groupBy("season").count().collect()))


def fact_rows(
    stats: DataFrame,
    teams: DataFrame,
    seasons: DataFrame,
    salaries: DataFrame,
    awards: DataFrame,
    injuries: DataFrame,
) -> DataFrame:
    """Return one row per distinct raw stat line and salary version valid in its season.

    The arguments after ``stats`` are the five dimensions. Awards and injuries are attached to
    regular-season rows only, as sorted key arrays. They are pre-aggregated to one row per player
    and season, so joining them never fans out the wide stat lines.
    """
    line_counts = count_lines_per_season(stats)
    season_salaries = expand_salaries_by_season(salaries, line_counts)
    events = assign_events_to_seasons(awards, injuries, seasons)
    joined = join_dimensions(
        stats, teams, seasons, line_counts, season_salaries, events
    )
    return joined.select(*schemas.FACT_STATS.columns)


def expand_salaries_by_season(salaries: DataFrame, seasons: Iterable[str]) -> DataFrame:
    """Explode each salary version into one row per season in which it is valid."""
    return explode_valid_periods(
        salaries, "start_season", "end_season", "season", seasons
    )


def assign_events_to_seasons(
    awards: DataFrame, injuries: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Assign injuries to seasons and union them with the awards.

    An injury counts in full in each season that contains its start or return date, but not in a
    season that it only spans.
    """
    calendar = seasons.select("season", *schemas.SEASON_BOUNDS)
    season_injuries = endpoint_join(
        injuries, ("injured_on", "returned"), calendar, schemas.SEASON_BOUNDS
    )
    return season_injuries.unionByName(awards, allowMissingColumns=True)


def join_dimensions(
    stats: DataFrame,
    teams: DataFrame,
    seasons: DataFrame,
    line_counts: Mapping[str, int],
    season_salaries: DataFrame,
    events: DataFrame,
    *event_aggs: Column,
) -> DataFrame:
    """Deduplicate the stat lines and join them to the dimensions.

    Returns the fact columns, the remaining ``season_salaries`` columns and any ``event_aggs``.

    The lines are shuffled twice, in compressed form: by player and season for deduplication and
    joins, then by output partition for key assignment and writing. Only skewed keys need additional
    shuffles.
    """
    team_lookup = teams.select(F.col("abbreviation").alias("team_code"), "team_sk")
    lines = lookup_join(
        compress_cells(pack_cells(stats)), team_lookup, ["team_code"], "left"
    )
    join_inputs = (
        lines.withColumn("position", position_key()),
        season_salaries,
        events,
    )
    is_skewed = detect_skewed_keys(join_inputs, PLAYER_SEASON)
    if is_skewed is None:
        joined = _join_unskewed(*join_inputs, event_aggs)
    else:
        joined = _join_unskewed(
            *(df.filter(~is_skewed) for df in join_inputs), event_aggs
        ).unionByName(
            _join_skewed(*(df.filter(is_skewed) for df in join_inputs), event_aggs)
        )
    is_regular = F.col("season_phase") == REGULAR
    regular_season_cols = ("award_sks", "injury_sks", "injury_days")
    joined = joined.withColumns(
        {name: F.when(is_regular, F.col(name)) for name in regular_season_cols}
    )
    joined = lookup_join(
        joined, seasons.select("season", "season_sk"), ["season"], "left"
    )
    grain_cols = ["first_position", "salary_sk"]
    with_keys = add_partitioned_key(
        joined, schemas.PERIOD, grain_cols, "stats_sk", line_counts
    )

    copy_count = F.col("copies").cast("int")
    with_counts = with_keys.withColumns(
        {
            "award_sks": F.sort_array(
                F.flatten(F.array_repeat("award_sks", copy_count))
            ),
            "award_count": F.coalesce(F.array_size("award_sks") * copy_count, F.lit(0)),
            "injury_count": F.coalesce(F.array_size("injury_sks"), F.lit(0)),
            "injury_days": F.coalesce("injury_days", F.lit(0)),
        }
    )
    return unpack_cells(parse_compressed_cells(with_counts))


def injury_bridge(fact: DataFrame, injuries: DataFrame) -> DataFrame:
    """Return one row per fact row and linked injury, for reporting tools without array support."""
    injury_refs = fact.select("stats_sk", "player", "season", "team_sk", "injury_sks")
    return key_array_join(
        injury_refs, "injury_sks", injuries.drop("player", "team"), "injury_sk"
    )


def _join_unskewed(
    lines: DataFrame,
    season_salaries: DataFrame,
    events: DataFrame,
    event_aggs: Sequence[Column],
) -> DataFrame:
    """Deduplicate and join the lines with one shuffle, sending each player-season to one task."""
    return (
        _deduplicate_lines(lines.repartition(*PLAYER_SEASON))
        .join(season_salaries, PLAYER_SEASON, "left")
        .join(
            _aggregate_events(events.repartition(*PLAYER_SEASON), event_aggs),
            PLAYER_SEASON,
            "left",
        )
    )


def _join_skewed(
    lines: DataFrame,
    season_salaries: DataFrame,
    events: DataFrame,
    event_aggs: Sequence[Column],
) -> DataFrame:
    """Return the same rows as ``_join_unskewed``, spreading each player-season across tasks.

    Player-seasons without a salary also get a lookup row. This allows an inner join, the only type
    for which Spark splits a key that is skewed on either side (stat lines or salary versions).
    Events are aggregated only for player-seasons with stat lines, so a placeholder name with many
    reports but no stat line is never collected in a single task.
    """
    player_seasons = write_scratch_table(lines.select(PLAYER_SEASON).distinct())
    season_salaries = season_salaries.dropna(subset="player")
    without_salary = player_seasons.join(
        season_salaries.select(PLAYER_SEASON).distinct(), PLAYER_SEASON, "left_anti"
    )
    # Use an inner join because Spark would repeat a semi-join for each event type.
    aggregated_events = _aggregate_events(
        lookup_join(events, player_seasons, PLAYER_SEASON), event_aggs
    )
    salary_lookup = season_salaries.unionByName(
        without_salary, allowMissingColumns=True
    )
    dimension_lookup = lookup_join(
        salary_lookup, aggregated_events, PLAYER_SEASON, "left"
    )
    return lookup_join(
        _deduplicate_lines(lines), dimension_lookup, PLAYER_SEASON, nulls_match=True
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on their raw values, recording the copy count and first source position."""
    grouped = lines.groupBy(
        "player", "team_sk", "pos", "digits", "counts", "rates", *schemas.PERIOD
    )
    return grouped.agg(
        F.count("*").alias("copies"), F.min("position").alias("first_position")
    )


def _aggregate_events(events: DataFrame, event_aggs: Sequence[Column]) -> DataFrame:
    return events.groupBy(*PLAYER_SEASON).agg(
        _sorted_keys("award_sk").alias("award_sks"),
        _sorted_keys("injury_sk").alias("injury_sks"),
        F.sum("days_missed").alias("injury_days"),
        *event_aggs,
    )


def _sorted_keys(key_col: str) -> Column:
    return F.when(F.count(key_col) > 0, F.sort_array(F.collect_list(key_col)))


FACT_JOB = Job(
    "fact_stats",
    schemas.FACT_STATS,
    (
        schemas.PLAYER_STATS,
        schemas.DIM_TEAMS,
        schemas.DIM_SEASONS,
        schemas.DIM_SALARY,
        schemas.DIM_AWARDS,
        schemas.DIM_INJURIES,
    ),
    fact_rows,
    partial(Warehouse.replace, grouped=True),
)
BRIDGE_JOB = Job(
    "stats_injury_bridge",
    schemas.STATS_INJURY_BRIDGE,
    (schemas.FACT_STATS, schemas.DIM_INJURIES),
    injury_bridge,
)
JOBS = (FACT_JOB,)


def build_star_schema(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Build the given silver tables in a scratch warehouse from the raw tables in ``data_dir``."""
    return build_from_raw(
        spark, data_dir, (*dimensions.JOBS, FACT_JOB, BRIDGE_JOB), *tables
    )


def fact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the stored fact table."""
    return build_star_schema(spark, data_dir, schemas.FACT_STATS).read(
        schemas.FACT_STATS
    )


def stats_injury_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the bridge table between the fact table and the injury dimension."""
    bridge = schemas.STATS_INJURY_BRIDGE
    return build_star_schema(spark, data_dir, bridge).read(bridge)
