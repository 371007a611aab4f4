"""Team and league payrolls, salary distributions and cost efficiency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.analysis.salaries.history import select_primary_contracts
from courtmart.functions.exact import MILLION, to_decimal_millionths, rounded_quotient
from courtmart.functions.seasons import REGULAR, season_from_range
from courtmart.functions.values import MONEY_TYPE, read_money
from courtmart.operators.joins import lookup_join
from courtmart.operators.ordered import add_ascending_rank, summary_with_median
from courtmart.plans.silver.stat_lines import distinct_lines
from courtmart.sources.inputs import read_input, read_inputs, spread

PAYROLL_TYPE = "decimal(20,0)"
PERCENTILE_POINTS = (10, 25, 50, 75, 90, 99)
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def compute_payroll_totals(salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute payroll per season and team, per season and overall.

    Teams missing from ``teams`` are grouped under ``Unknown``.
    """
    rollup_levels = F.expr("""array(
            struct('team' AS grain, season, coalesce(team_name, 'Unknown') AS team_name),
            struct('season' AS grain, season, 'All' AS team_name),
            struct('total' AS grain, 'All' AS season, 'All' AS team_name)
        )""")
    known_teams = teams.select(F.col("team_name").alias("team"), "team_name")
    contracts = lookup_join(
        select_primary_contracts(salaries), known_teams, ["team"], "left"
    )
    group_cols = ["grain", "season", "team_name"]
    summary = summary_with_median(
        contracts.select(F.inline(rollup_levels), "salary"), "salary", group_cols
    )
    return summary.select(
        *group_cols,
        F.col("count").alias("salary_count"),
        F.col("sum").cast(PAYROLL_TYPE).alias("payroll"),
        F.col("max").alias("top_salary"),
        F.col("median").alias("median_salary"),
    )


def rank_finalist_payrolls(
    salaries: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return each season's champion and runner-up with their payroll rank for that season."""
    totals = (
        select_primary_contracts(salaries)
        .groupBy("season", F.col("team").alias("team_name"))
        .agg(F.sum("salary").cast(PAYROLL_TYPE).alias("payroll"))
    )
    payrolls = lookup_join(totals, teams, ["team_name"], "left_semi").withColumn(
        "payroll_rank",
        F.rank().over(Window.partitionBy("season").orderBy(F.desc("payroll"))),
    )
    team_counts = payrolls.groupBy("season").agg(
        F.count("payroll").cast("int").alias("ranked_teams")
    )
    return (
        seasons.unpivot("season", ["champion", "runner_up"], "finish", "team_name")
        .join(teams, "team_name", "left_semi")
        .join(payrolls, ["season", "team_name"], "left")
        .join(team_counts, "season", "left")
        .select(
            "season", "finish", "team_name", "payroll", "payroll_rank", "ranked_teams"
        )
        .fillna(0, "ranked_teams")
    )


def rank_cost_per_point(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Rank paid players within each season by salary per regular-season point, lowest first."""
    regular_stats = stats.filter(F.col("season_phase") == REGULAR)
    games, points_per_game = F.col("gp"), F.col("pts")
    scaled_points = F.when(
        (games > 0) & (points_per_game > 0),
        games * to_decimal_millionths(points_per_game),
    )
    points = (
        distinct_lines(regular_stats)
        .groupBy("player", "season")
        .agg(F.sum(scaled_points).alias("points"))
    )
    cost = rounded_quotient(F.col("salary") * MILLION, F.col("points"), 2).cast(
        "decimal(18,2)"
    )
    costs = (
        points.join(select_primary_contracts(salaries), ["player", "season"])
        .filter((F.col("points") > 0) & (F.col("salary") > 0))
        .select(
            "player",
            "season",
            "salary",
            (F.col("points") / MILLION).cast("double").alias("total_points"),
            cost.alias("cost_per_point"),
        )
    )
    ranked = add_ascending_rank(costs, "cost_per_point", ["season"], "value_rank")
    return ranked.withColumn("value_rank", F.col("value_rank").cast("int"))


def estimate_salary_percentiles(
    salaries: DataFrame, percentiles: Sequence[int] = PERCENTILE_POINTS
) -> DataFrame:
    """Estimate percentiles of reported salaries using one mergeable sketch per season."""
    amounts = salaries.select(
        season_from_range(F.col("season")).alias("season"),
        read_money(F.col("salary")).cast("bigint").alias("salary"),
    )
    estimates = F.percentile_approx(
        "salary", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        amounts.groupBy("season")
        .agg(F.count("salary").alias("salary_count"), estimates.alias("salary"))
        .filter(F.col("season").isNotNull())
        .withColumn("percentile_point", F.lit(list(percentiles)))
        .select(
            "season",
            "salary_count",
            F.inline(F.arrays_zip("percentile_point", "salary")),
        )
        .select(
            "season",
            "percentile_point",
            "salary_count",
            F.col("salary").cast(MONEY_TYPE),
        )
    )


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payroll by team and season, with season subtotals and a grand total."""
    return compute_payroll_totals(
        *read_inputs(spark, data_dir, schemas.SALARIES, schemas.TEAMS)
    )


def champion_payroll_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payroll ranks of each season's finalists."""
    inputs = read_inputs(
        spark, data_dir, schemas.SALARIES, schemas.TEAMS, schemas.SEASONS
    )
    return rank_finalist_payrolls(*inputs)


def salary_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players ranked by cost per point within each season."""
    stats, salaries = read_inputs(
        spark, data_dir, schemas.PLAYER_STATS, schemas.SALARIES
    )
    return rank_cost_per_point(spread(stats), salaries)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate salary percentiles per season."""
    return estimate_salary_percentiles(read_input(spark, data_dir, schemas.SALARIES))
