"""Prediction models for salaries, awards, scoring and injury duration."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.analysis.salaries.history import select_primary_contracts
from courtmart.functions.names import before_comma
from courtmart.functions.seasons import season_from_end_year, start_year
from courtmart.models.profiles import (
    FIRST_PREDICTED_SEASON,
    OUTPUT_MEASURES,
    build_season_profiles,
)
from courtmart.models.regression import fit_linear, fit_logistic
from courtmart.operators.joins import lookup_join
from courtmart.plans.silver.dimensions import injury_dimension, season_dimension
from courtmart.sources.inputs import read_input, read_inputs
from courtmart.storage import write_scratch_table

FIRST_PREDICTED_DAY = date(2020, 7, 1)
# Clamp predictions to this range so they cannot overflow a salary column.
LOG_SALARY_RANGE = (0.0, math.log(1e10))
# Prior weight: at this many cases, an injury type's median and the global median are weighted equally.
PRIOR_CASES = 2


def estimate_salaries(
    stats: DataFrame, salaries: DataFrame, first_season: str = FIRST_PREDICTED_SEASON
) -> DataFrame:
    """Return actual and predicted salaries from ``first_season`` on, training on earlier seasons.

    Log salary is regressed on the measures, their log-like (asinh) transforms and the year, which
    extrapolates salary growth.
    """
    contracts = (
        select_primary_contracts(salaries).filter(F.col("salary") > 0).drop("team")
    )
    profiles = build_season_profiles(stats, OUTPUT_MEASURES)
    examples = write_scratch_table(profiles.join(contracts, ["player", "season"]))
    is_holdout = F.col("season") >= first_season
    features = [
        *map(F.col, OUTPUT_MEASURES),
        *map(F.asinh, OUTPUT_MEASURES),
        start_year(F.col("season")),
    ]
    log_salary = fit_linear(examples.filter(~is_holdout), F.log("salary"), features)
    log_min, log_max = map(F.lit, LOG_SALARY_RANGE)
    predicted = F.exp(F.least(F.greatest(log_salary, log_min), log_max)).alias(
        "predicted_salary"
    )
    return examples.filter(is_holdout).select("player", "season", "salary", predicted)


def predict_award_probabilities(
    stats: DataFrame, awards: DataFrame, first_season: str = FIRST_PREDICTED_SEASON
) -> DataFrame:
    """Return the award probability and actual outcome per player season from ``first_season`` on."""
    winners = awards.select(
        before_comma(F.col("recipient")).alias("player"),
        season_from_end_year(F.col("season")).alias("season"),
        F.lit(True).alias("won"),
    ).distinct()
    profiles = build_season_profiles(stats, OUTPUT_MEASURES)
    examples = write_scratch_table(
        profiles.join(winners, ["player", "season"], "left").fillna(False)
    )
    is_holdout = F.col("season") >= first_season
    probability = fit_logistic(
        examples.filter(~is_holdout), F.col("won"), [*map(F.asinh, OUTPUT_MEASURES)]
    )
    return examples.filter(is_holdout).select(
        "player", "season", "won", probability.alias("win_chance")
    )


def forecast_points(
    stats: DataFrame, seasons: DataFrame, first_season: str = FIRST_PREDICTED_SEASON
) -> DataFrame:
    """Forecast points per game from ``first_season`` on, using only each player's prior seasons.

    The model predicts the change from the previous season, capturing reversion to the player's
    career mean and the effect of experience.
    """
    calendar = season_dimension(seasons).select("season", "season_sk")
    profiles = lookup_join(
        build_season_profiles(stats, OUTPUT_MEASURES), calendar, ["season"]
    )
    player_window = Window.partitionBy("player").orderBy("season_sk")
    preceding_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    examples = write_scratch_table(
        profiles.select(
            "player",
            "season",
            F.lag("pts").over(player_window).alias("previous_points"),
            F.col("pts").alias("actual_points"),
            F.lag("mins").over(player_window).alias("previous_minutes"),
            F.avg("pts").over(preceding_window).alias("career_points"),
            F.count("*").over(preceding_window).alias("experience"),
            (F.col("season_sk") - F.lag("season_sk").over(player_window)).alias("step"),
        ).filter(F.col("step") == 1)
    )
    previous = F.col("previous_points")
    career_mean = F.col("career_points")
    years = F.col("experience")
    features = [
        previous,
        F.col("previous_minutes"),
        *(career_mean * weight for weight in (1, years, 1 / years)),
        years,
        1 / years,
    ]
    is_holdout = F.col("season") >= first_season
    delta = fit_linear(
        examples.filter(~is_holdout), F.col("actual_points") - previous, features
    )
    return examples.filter(is_holdout).select(
        "player",
        "season",
        previous,
        "actual_points",
        (previous + delta).alias("predicted_points"),
    )


def estimate_days_out(
    injuries: DataFrame, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Estimate days missed by injury type for each injury from ``first_day`` on, including open ones.

    Durations are long-tailed, so the estimate is the median, which minimises the absolute error.
    Rare types are shrunk towards the global median, and unseen types fall back to it.
    """
    reports = injury_dimension(injuries)
    days = F.greatest("days_missed", F.lit(0))
    training = reports.filter(
        (F.col("injured_on") < first_day) & F.col("days_missed").isNotNull()
    )
    median = F.percentile_approx(days, 0.5)
    type_stats = training.groupBy("injury").agg(
        median.alias("usual"), F.count("*").alias("cases")
    )
    global_median = F.coalesce(training.agg(median).scalar(), F.lit(0)).cast("double")
    cases = F.col("cases").cast("double")
    smoothed_median = (cases * F.col("usual") + PRIOR_CASES * global_median) / (
        cases + PRIOR_CASES
    )
    holdout = reports.filter(F.col("injured_on") >= first_day)
    return lookup_join(
        holdout, write_scratch_table(type_stats), ["injury"], "left"
    ).select(
        *schemas.SOURCE_POSITION,
        "injury",
        "days_missed",
        F.coalesce(smoothed_median, global_median).alias("predicted_days"),
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted salaries for recent seasons, to find over- and underpaid players."""
    return estimate_salaries(
        *read_inputs(spark, data_dir, schemas.PLAYER_STATS, schemas.SALARIES)
    )


def award_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of winning an award for each recent player season."""
    return predict_award_probabilities(
        *read_inputs(spark, data_dir, schemas.PLAYER_STATS, schemas.AWARDS)
    )


def scoring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual points per game for recent seasons."""
    return forecast_points(
        *read_inputs(spark, data_dir, schemas.PLAYER_STATS, schemas.SEASONS)
    )


def injury_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated and reported days missed for recent injuries."""
    return estimate_days_out(read_input(spark, data_dir, schemas.INJURIES))
