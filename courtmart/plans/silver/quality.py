"""Data quality checks for the star schema and its raw inputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.values import read_number, read_whole_number
from courtmart.operators.joins import explode_valid_periods
from courtmart.plans.silver.dimensions import salary_dimension
from courtmart.plans.silver.fact import build_star_schema
from courtmart.plans.silver.stat_lines import parse_stat_lines
from courtmart.sources.inputs import read_input, read_inputs, spread
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

# (dimension table, surrogate key column, foreign key column in the fact table)
FOREIGN_KEYS = (
    (schemas.DIM_TEAMS, "team_sk", "team_sk"),
    (schemas.DIM_SEASONS, "season_sk", "season_sk"),
    (schemas.DIM_SALARY, "salary_sk", "salary_sk"),
    (schemas.DIM_AWARDS, "award_sk", "award_sks"),
    (schemas.DIM_INJURIES, "injury_sk", "injury_sks"),
)

# Validation rules for stat lines. Source pages round to tenths, hence the 0.25 points tolerance.
LINE_RULES = {
    "field goals made within attempts": "fgm <= fga",
    "threes made within attempts": "tpm <= tpa",
    "free throws made within attempts": "ftm <= fta",
    "threes within field goals": "tpm <= fgm",
    "points add up": "abs(pts - (2 * fgm + tpm + ftm)) <= 0.25",
    "double-doubles within games": "dd2 <= gp",
    "triple-doubles within double-doubles": "td3 <= dd2",
}


def foreign_key_coverage(warehouse: Warehouse) -> DataFrame:
    """Count the referencing fact rows and unreferenced dimension rows for each dimension.

    ``dangling_keys`` and ``repeated_keys`` are 0 in a consistent warehouse.
    """
    fact = warehouse.read(schemas.FACT_STATS)

    def compute_coverage(dimension: Table, key_col: str, fk_col: str) -> DataFrame:
        fk_array = F.col(fk_col) if fk_col != key_col else F.array(fk_col)
        references = fact.select(
            F.posexplode_outer(fk_array).alias("place", "key")
        ).fillna(0, "place")
        key_counts = (
            warehouse.read(dimension)
            .select(F.col(key_col).alias("key"))
            .unionByName(references, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.count_if(F.col("place").isNull()).alias("held"),
                F.count("place").alias("referred"),
                F.count_if(F.col("place") == 0).alias("fact_rows"),
            )
        )
        dim_row_count = F.col("held")
        ref_count = F.col("referred")
        has_key = F.col("key").isNotNull()
        return key_counts.select(
            F.lit(dimension.name).alias("dimension_name"),
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(F.when(has_key, F.col("fact_rows"))).alias("linked_fact_rows"),
            F.sum(dim_row_count).alias("dimension_rows"),
            F.sum(F.when(ref_count == 0, dim_row_count)).alias("unused_dimension_rows"),
            F.count_if(has_key & (dim_row_count == 0)).alias("dangling_keys"),
            F.count_if(dim_row_count > 1).alias("repeated_keys"),
        )

    return reduce(
        DataFrame.unionByName, (compute_coverage(*fk) for fk in FOREIGN_KEYS)
    ).fillna(0)


def version_overlaps(versions: DataFrame, seasons: DataFrame) -> DataFrame:
    """Find players and calendar seasons with multiple salary versions, which fan out fact rows."""
    season_labels = [season for (season,) in seasons.select("season").collect()]
    return (
        explode_valid_periods(
            versions, "start_season", "end_season", "season", season_labels
        )
        .groupBy("player", "season")
        .agg(
            F.count("*").alias("version_count"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
        .filter(F.col("version_count") > 1)
    )


def value_profile(stats: DataFrame) -> DataFrame:
    """Count null, parseable and unparseable raw values per season and measure.

    Cells are grouped by raw text first, so each distinct string is parsed only once.
    """
    raw_text = F.col("text")
    cell_count = F.col("cells")
    value = F.col("value")
    int_measures = [name for name, dtype in schemas.MEASURES.items() if dtype == "int"]
    parsed_int = F.when(
        F.col("measure_name").isin(int_measures), read_whole_number(raw_text)
    )
    is_unparseable = raw_text.isNotNull() & value.isNull()
    return (
        stats.unpivot("season", list(schemas.MEASURES), "measure_name", "text")
        .groupBy("season", "measure_name", "text")
        .agg(F.count("*").alias("cells"))
        .withColumn("value", parsed_int.otherwise(read_number(raw_text)))
        .groupBy("season", "measure_name")
        .agg(
            F.sum(F.when(raw_text.isNull(), cell_count).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(value.isNotNull(), cell_count).otherwise(0)).alias(
                "readable_count"
            ),
            F.sum(F.when(is_unparseable, cell_count).otherwise(0)).alias(
                "unreadable_count"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min_by(
                raw_text, F.when(is_unparseable, F.struct(-cell_count, raw_text))
            ).alias("top_unreadable"),
        )
    )


def rule_violations(stats: DataFrame) -> DataFrame:
    """Count checked lines and violations per season and rule, skipping lines with null operands.

    Only this check catches a shifted column on the source site, as its values still parse.
    """
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(F.expr(predicate)).alias("checked_lines"),
            F.count_if(~F.expr(predicate)).alias("violations"),
        )
        for rule, predicate in LINE_RULES.items()
    ]
    per_season = (
        parse_stat_lines(stats)
        .groupBy("season")
        .agg(F.array(*rule_counts).alias("tallies"))
    )
    return per_season.select("season", F.inline("tallies"))


def fact_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and report foreign key coverage for the stored tables."""
    return foreign_key_coverage(build_star_schema(spark, data_dir, schemas.FACT_STATS))


def salary_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping versions built from the salary lists in ``data_dir``."""
    salaries, seasons = read_inputs(spark, data_dir, schemas.SALARIES, schemas.SEASONS)
    return version_overlaps(salary_dimension(salaries), seasons)


def stats_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stat lines in ``data_dir`` to show how many values would fail to parse."""
    return value_profile(spread(read_input(spark, data_dir, schemas.PLAYER_STATS)))


def stat_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rule violations for the stat lines in ``data_dir``."""
    return rule_violations(read_input(spark, data_dir, schemas.PLAYER_STATS))
