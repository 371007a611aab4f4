"""Test models for holdout accuracy, agreement with exact solutions and sparse training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.definitions import inline_dependencies
from courtmart.models import predictions, ratings, styles
from courtmart.models.profiles import STYLE_MEASURES
from courtmart.sources.inputs import read_inputs
from tests.support import collect_sorted_rows, run_sql, sample_dir, make_table_df

DATA_DIR = sample_dir("sf0.01")
PROFILES = """-- uses: stats_typed
    SELECT player, season, avg(COLUMNS('^(pts|reb|ast|stl|blk)$'))
    FROM stats_typed WHERE player <> '' AND season_phase = 'Regular' GROUP BY ALL
"""
OBSERVATIONS = """-- uses: stats_typed
    SELECT player, team_code || ' ' || season AS roster, avg(pts) AS points
    FROM stats_typed JOIN teams ON team_code = abbreviation
    WHERE player <> '' AND season_phase = 'Regular' AND pts IS NOT NULL GROUP BY ALL
"""


def query(sql, data_dir=DATA_DIR):
    return run_sql(inline_dependencies(sql), data_dir).to_pandas()


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def standardised_profiles(data_dir):
    profiles = query(PROFILES, data_dir).dropna().set_index(["player", "season"])
    return (profiles - profiles.mean()) / profiles.std(ddof=0)


def stat_lines(spark, *lines):
    records = [
        {
            **dict.fromkeys(("mins", *STYLE_MEASURES), "1"),
            **{"player_team": f"{player} OWL", "season": season, "pts": str(points)},
            "season_phase": "Regular",
        }
        for player, season, points in lines
    ]
    return make_table_df(spark, schemas.PLAYER_STATS, records)


def test_salary_model_beats_holdout_mean_baseline(spark):
    result = predictions.salary_model(spark, DATA_DIR).toPandas()
    actual = np.log(result.salary.astype(float))
    assert len(result) > 500 and (result.season >= "2020_21").all()
    assert (
        root_mean_square(np.log(result.predicted_salary) - actual) < 0.7 * actual.std()
    )


def test_award_model_ranks_winners_above_non_winners(spark):
    result = predictions.award_model(spark, DATA_DIR).toPandas()
    winners, others = (
        result.win_chance[result.won == won].to_numpy() for won in (True, False)
    )
    assert result.win_chance.between(0, 1).all() and len(winners) > 50
    assert (winners[:, None] > others).mean() > 0.9


def test_scoring_forecast_beats_previous_season_baseline(spark):
    result = predictions.scoring_forecast(spark, DATA_DIR).toPandas()
    baseline_rmse = root_mean_square(result.previous_points - result.actual_points)
    assert len(result) > 1000
    assert (
        root_mean_square(result.predicted_points - result.actual_points)
        < 0.95 * baseline_rmse
    )


def test_injury_model_beats_holdout_median_baseline(spark):
    result = predictions.injury_duration_model(spark, DATA_DIR).toPandas()
    baseline_mae = (result.days_missed - result.days_missed.median()).abs().mean()
    assert (result.predicted_days >= 0).all() and result.days_missed.isna().any()
    assert (
        result.predicted_days - result.days_missed
    ).abs().mean() < 0.8 * baseline_mae


def test_predictions_have_no_target_leakage(spark):
    tables = (schemas.PLAYER_STATS, schemas.SALARIES, schemas.AWARDS, schemas.SEASONS)
    stats, salaries, awards, seasons = read_inputs(
        spark, sample_dir("sf0.001"), *tables
    )

    def replace_labels(df, column, value, first_season):
        should_replace = (F.col("season") >= first_season) & F.col(column).rlike(
            "[1-9]"
        )
        return df.withColumn(
            column, F.when(should_replace, value).otherwise(F.col(column))
        )

    def assert_same_predictions(left, right):
        before, after = (
            {row[:2]: row[-1] for row in result.collect()} for result in (left, right)
        )
        assert before and before == pytest.approx(
            {key: after[key] for key in before}, rel=1e-3
        )

    assert_same_predictions(
        predictions.estimate_salaries(stats, salaries),
        predictions.estimate_salaries(
            stats, replace_labels(salaries, "salary", "$7", "2020")
        ),
    )
    assert_same_predictions(
        predictions.predict_award_probabilities(stats, awards),
        predictions.predict_award_probabilities(
            stats, awards.where("season <= '2020'")
        ),
    )
    assert_same_predictions(
        predictions.forecast_points(stats, seasons),
        predictions.forecast_points(
            replace_labels(stats, "pts", "77", "2024_25"), seasons
        ),
    )


def test_models_predict_with_little_or_no_training_data(spark):
    stats = stat_lines(spark, ("Ari", "2010_11", 3), ("Ari", "2022_23", -999999999))
    salaries = [{"player_pos": "Ari", "season": "2022_2023", "salary": "$9"}]
    salary_df = predictions.estimate_salaries(
        stats, make_table_df(spark, schemas.SALARIES, salaries)
    )
    assert 0 < salary_df.first().predicted_salary < np.inf
    award_df = predictions.predict_award_probabilities(
        stats, make_table_df(spark, schemas.AWARDS, [])
    )
    assert 0 <= award_df.first().win_chance <= 1
    reports = [
        {"injury": "known", "injured_on": "1 May 2010", "days_missed": "8"},
        {"injury": "new", "injured_on": "1 July 2020", "days_missed": "90"},
    ]
    duration_df = predictions.estimate_days_out(
        make_table_df(spark, schemas.INJURIES, reports)
    )
    assert collect_sorted_rows(duration_df, "injury", "predicted_days") == [
        ("new", 8.0)
    ]


def test_adjusted_scoring_matches_closed_form_ridge_solution(spark):
    data_dir = sample_dir("sf0.001")
    observations = query(OBSERVATIONS, data_dir)
    design = pd.get_dummies(observations[["player", "roster"]], dtype=float)
    mean = observations.points.mean()
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    solution = np.linalg.solve(normal_matrix, design.T @ (observations.points - mean))
    effects = pd.Series(solution, design.columns)
    expected = {
        player: mean + effects[f"player_{player}"] for player in observations.player
    }
    actual = ratings.adjusted_scoring(spark, data_dir).select(
        "player", "adjusted_points"
    )
    assert dict(actual.collect()) == pytest.approx(expected, rel=1e-4)


def test_similar_seasons_are_exact_nearest_neighbours(spark):
    data_dir = sample_dir("sf0.001")
    profiles = standardised_profiles(data_dir)
    players = profiles.index.get_level_values("player")
    actual = (
        styles.similar_player_seasons(spark, data_dir)
        .toPandas()
        .sort_values("match_rank")
    )
    assert len(actual) == 5 * len(profiles)
    for key, matches in actual.groupby(["player", "season"]):
        distances = np.linalg.norm(
            profiles[players != key[0]] - profiles.loc[key], axis=1
        )
        assert list(matches.profile_distance) == pytest.approx(
            np.sort(distances)[:5], abs=1e-9
        )


def test_archetypes_have_low_inertia_and_correct_centroid_distances(spark):
    result = (
        styles.player_archetypes(spark, DATA_DIR)
        .toPandas()
        .set_index(["player", "season"])
    )
    profiles = standardised_profiles(DATA_DIR)
    assert len(result) == len(profiles) and set(result.archetype) == set(range(6))
    offsets = profiles - profiles.groupby(result.archetype).transform("mean")
    distances = np.linalg.norm(offsets.loc[result.index], axis=1)
    assert list(result.centre_distance) == pytest.approx(distances, abs=1e-6)
    assert np.square(distances).sum() < 0.33 * np.square(profiles.to_numpy()).sum()


def test_six_distinct_profiles_form_six_clusters_despite_duplicates(spark):
    duplicates = [(f"Same {n}", "2020_21", 0) for n in range(300)]
    stats = stat_lines(
        spark, *duplicates, *((f"Odd {n}", "2020_21", 30**n) for n in range(5))
    )
    sizes = styles.cluster_archetypes(stats).groupBy("archetype").count()
    assert sorted(size for _, size in sizes.collect()) == [1, 1, 1, 1, 1, 300]
