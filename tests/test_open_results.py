"""Test jobs with no exact SQL reference: approximations, graph algorithms, UUIDs and file paths."""

import itertools
import uuid
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from courtmart.analysis.players import identity, rosters
from courtmart.analysis.salaries import moves, payrolls
from courtmart.definitions import load_definition, inline_dependencies
from courtmart.plans.application import events, logs, messages
from courtmart.plans.silver.lookups import DEFAULT_PLAYER
from tests.brute_force import connected_components, normalize_name, is_one_edit_apart
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

KNOWN_LINES = """-- uses: stats_typed
    SELECT player, team_name, season FROM stats_typed JOIN teams ON team_code = abbreviation
    WHERE player <> ''
"""
MENTIONS = """-- uses: stats_typed
    SELECT 'player_stats', player FROM stats_typed
    UNION ALL SELECT 'salaries', split_part(player_pos, ',', 1) FROM salaries
    UNION ALL SELECT 'awards', split_part(recipient, ',', 1) FROM awards
    UNION ALL SELECT 'injuries', player FROM injuries
"""


@pytest.fixture
def query(rough_dir):
    def run(sql):
        return [
            tuple(row.values())
            for row in run_sql(inline_dependencies(sql), rough_dir).to_pylist()
        ]

    return run


def test_name_matches(spark, rough_dir, query):
    mentions = [(source, name) for source, name in query(MENTIONS) if name]
    row_counts = Counter(name for source, name in mentions if source == "player_stats")
    names_by_frequency = sorted(row_counts, key=lambda name: (-row_counts[name], name))
    expected = []
    for source, name in sorted(
        {mention for mention in mentions if mention[1] not in row_counts}
    ):
        candidates = [
            other
            for other in names_by_frequency
            if normalize_name(other) == normalize_name(name)
        ]
        expected.append(
            (
                source,
                name,
                normalize_name(name),
                len(candidates),
                next(iter(candidates), None),
            )
        )
    assert (
        expected
        and collect_sorted_rows(identity.player_name_matches(spark, rough_dir))
        == expected
    )


def test_identity_clusters(spark, rough_dir, query):
    normalized = {name: normalize_name(name) for _, name in query(MENTIONS) if name}

    def is_match(left, right):
        return (
            left == right
            or min(len(left), len(right)) >= 10
            and is_one_edit_apart(left, right)
        )

    pairs = itertools.combinations_with_replacement(normalized, 2)
    roots = connected_components(
        (a, b) for a, b in pairs if is_match(normalized[a], normalized[b])
    )
    sizes = Counter(roots.values())
    expected = sorted((name, root, sizes[root]) for name, root in roots.items())
    assert (
        collect_sorted_rows(identity.player_identity_clusters(spark, rough_dir))
        == expected
    )


def test_teammate_distance(spark, rough_dir, query):
    squads = defaultdict(set)
    for player, *squad in query(KNOWN_LINES):
        squads[tuple(squad)].add(player)
    hops = dict.fromkeys(set().union(*squads.values()))
    frontier, level = {DEFAULT_PLAYER}, 0
    while frontier:
        hops.update(dict.fromkeys(frontier, level))
        teammates = set().union(
            *(squad for squad in squads.values() if squad & frontier)
        )
        frontier, level = {
            teammate for teammate in teammates if hops[teammate] is None
        }, level + 1
    assert (
        level > 3
        and dict(rosters.teammate_distance(spark, rough_dir).collect()) == hops
    )


def test_team_pull_rank_is_pagerank_fixed_point(spark, rough_dir):
    edges = run_sql(load_definition("team_moves"), rough_dir).to_pylist()
    teams = {
        row.team_name: row for row in moves.team_pull_rank(spark, rough_dir).collect()
    }
    dangling_mass = sum(
        team.pull_score for team in teams.values() if not team.moves_out
    )
    for name, team in teams.items():
        in_edges = [
            (teams[e["from_team"]], e["move_count"])
            for e in edges
            if e["to_team"] == name
        ]
        inflow = sum(
            source.pull_score * count / source.moves_out for source, count in in_edges
        )
        expected = (0.15 + 0.85 * dangling_mass) / len(teams) + 0.85 * inflow
        assert team.pull_score == pytest.approx(expected, rel=1e-9)
        assert team.moves_in == sum(count for _, count in in_edges)


def test_distinct_player_estimates(spark, rough_dir, query):
    groups = defaultdict(list)
    for player, team, season in query(KNOWN_LINES):
        for group in (
            ("season", team, season),
            ("team", team, "All"),
            ("total", "All", "All"),
        ):
            groups[group].append(player)
    actual = collect_sorted_rows(rosters.approx_distinct_players(spark, rough_dir))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(names)) for key, names in groups.items()
    )
    for row in actual:
        assert row[4] == pytest.approx(len(set(groups[row[:3]])), rel=0.03)


def test_salary_percentile_rank_error_is_within_one_percent(spark, rough_dir, query):
    amounts = defaultdict(list)
    for season, salary in query(
        "-- uses: salary_rows\nSELECT season, salary FROM salary_rows"
    ):
        if salary is not None:
            amounts[season].append(salary)
    actual = collect_sorted_rows(payrolls.approx_salary_quantiles(spark, rough_dir))
    assert len(actual) == len(amounts) * len(payrolls.PERCENTILE_POINTS)
    for season, percentile, count, salary in actual:
        assert count == len(amounts[season]) and salary in amounts[season]
        assert (
            100 * sum(other < salary for other in amounts[season])
            <= (percentile + 1) * count
        )
        assert (
            100 * sum(other <= salary for other in amounts[season])
            >= (percentile - 1) * count
        )


def test_frequent_messages_finds_heavy_hitters_in_long_tailed_data(spark):
    logs_df = spark.range(400_000).selectExpr(
        "'info' AS log_level",
        """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare'
                WHEN id % 10 = 2 THEN '' ELSE string(id) END AS message""",
    )
    actual = dict(
        messages.frequent_messages(logs_df)
        .select("message", "count_estimate")
        .collect()
    )
    assert actual == pytest.approx({"": 40_000, "one percent": 4000}, abs=400)


def test_frequent_message_counts_are_exact_for_small_input(spark, rough_dir):
    expected_sql = """
        SELECT log_level, message, count(*) AS count_estimate,
            (sum(count(*)) OVER (PARTITION BY log_level))::BIGINT AS level_rows
        FROM app_logs WHERE log_level IS NOT NULL AND message IS NOT NULL
        GROUP BY log_level, message QUALIFY count_estimate >= 0.0075 * level_rows
    """
    assert_matches_sql(
        messages.approx_frequent_messages(spark, rough_dir), expected_sql, rough_dir
    )


def test_scan_report_matches_files_on_disk(spark, rough_dir, query):
    report = logs.logs_scan_files(spark, rough_dir).collect()
    hours = query(
        "-- uses: logs_hourly_load\nSELECT event_hour, log_level FROM logs_hourly_load"
    )
    assert {row.event_hour: row.row_count for row in report} == Counter(
        hour for hour, level in hours if level == "info"
    )
    for row in report:
        files = [Path(unquote(urlparse(uri).path)) for uri in row.file_paths]
        assert {file.parent.name for file in files} == {"log_level=info"}
        assert row.file_count == len(files)
        assert row.total_bytes == sum(file.stat().st_size for file in files)


def test_events_without_id_get_stable_unique_uuid(spark, rough_dir):
    events_df = events.user_events_append(spark, rough_dir)
    original_df = events_df.drop("event_id").withColumnRenamed("given_id", "event_id")
    assert_matches_sql(original_df, "SELECT * FROM user_events", rough_dir)
    assert events_df.filter("event_id <> given_id").isEmpty()
    generated_ids = collect_sorted_rows(
        events_df.filter("given_id IS NULL"), "event_id"
    )
    assert generated_ids and len(generated_ids) == len(set(generated_ids))
    assert generated_ids == collect_sorted_rows(
        events_df.filter("given_id IS NULL"), "event_id"
    )
    assert all(
        str(uuid.UUID(event_id, version=4)) == event_id for (event_id,) in generated_ids
    )
