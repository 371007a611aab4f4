"""Test dimensions, the fact table and marts against manually calculated results."""

import pytest

from courtmart import schemas
from courtmart.analysis.salaries import history
from courtmart.plans.build import run_attempt
from courtmart.plans.gold import marts
from courtmart.plans.gold.refresh import apply_pulls
from courtmart.plans.gold.sql_marts import POSITION_PAY_SQL, create_mart
from courtmart.plans.silver import dimensions, fact, resolved_names
from courtmart.plans.silver.lookups import dossiers, stat_lines_of
from courtmart.plans.silver.quality import foreign_key_coverage
from courtmart.sources.warehouse import Warehouse
from tests.support import CRAWL_START, collect_sorted_rows, make_table_df


def pay(name, year, salary, team="A"):
    return {
        "player_pos": name,
        "season": f"{year}_{year + 1}",
        "salary": salary,
        "team": team,
    }


def line(name, points, season="2021_22", phase="Regular"):
    return {"player_team": name, "pts": points, "season": season, "season_phase": phase}


def injury(player, injured_on, returned_on, days_missed):
    dates = {"injured_on": injured_on, "returned": returned_on}
    return {"player": player, **dates, "days_missed": days_missed, "injury": "Sprain"}


RAW_ROWS = {
    schemas.TEAMS: [
        {"abbreviation": "OWL", "team_name": "Owls"},
        {"abbreviation": "ELK", "team_name": "Elks"},
    ],
    schemas.SEASONS: [
        {
            "season": f"20{y}_{y + 1}",
            "season_start": f"01-10-20{y}",
            "season_end": f"30-06-20{y + 1}",
        }
        for y in (20, 21, 22)
    ],
    schemas.PLAYER_STATS: [
        line("Ari OWL", "30"),
        line("Ari OWL/ELK", "30"),
        line("Ari OWL", "10", phase="Post"),
        line("Bo OWL", "5"),
        line("Bo ELK", "--", season="2020_21"),
        line("Bo ELK", "4", season="2022_23"),
        line("Cy ZZZ", "9"),
    ],
    schemas.SALARIES: [pay("Ari, PG", 2021, "$300"), pay("Bo", 2021, "$100")],
    schemas.AWARDS: [
        {"award": "MVP", "recipient": "Ari, Owls", "season": "2022"},
        {"award": "mvp", "recipient": "Bo", "season": "2022"},
        {"recipient": "Bo", "season": "2023"},
    ],
    schemas.INJURIES: [
        injury("Ari", "30 June 2022", None, "10"),
        injury("Ari", "1 May 2022", "6 May 2022", "5"),
        injury("Bo", "1 May 2021", "1 October 2022", "500"),
    ],
}


def build(spark, raw_rows=RAW_ROWS, jobs=(*marts.JOBS, *fact.JOBS)):
    warehouse = Warehouse.scratch(spark)
    for table, records in raw_rows.items():
        warehouse.replace(table, make_table_df(spark, table, records))
    run_attempt(warehouse, [*jobs, *dimensions.JOBS])
    return warehouse


@pytest.fixture(scope="module")
def built(spark):
    return build(spark)


def test_salary_versions(spark, either_scan):
    snapshots = [
        *(
            pay("Raise", 2001 + n, amount)
            for n, amount in enumerate(["$1", "$1", "$2", "$1"])
        ),
        *(pay("Return", 2001 + n, "$1", team) for n, team in enumerate("ABA")),
        *(pay("Gap", year, "$1") for year in (2001, 2003)),
        *(
            pay("Blank", 2001 + n, text)
            for n, text in enumerate(["$1", None, "$2", None, "$1"])
        ),
        pay("Moved, PG", 2001, "$1"),
        pay("Moved, SG", 2002, "$2"),
        pay("Moved, PG", 2003, "$1"),
        pay("Twice", 2001, "$1"),
        pay("Twice", 2002, "$1"),
        pay("Twice", 2002, "$2"),
    ]
    versions_df = dimensions.salary_dimension(
        make_table_df(spark, schemas.SALARIES, snapshots)
    )
    actual = {}
    for row in versions_df.orderBy("start_season", "salary").collect():
        year_digits = row.start_season[3] + row.end_season[3]
        actual.setdefault(row.player, []).append((row.salary, year_digits))
        assert row.current_season == "2005_06"
    assert actual == {
        "Raise": [(1, "12"), (2, "33"), (1, "44")],
        "Return": [(1, "13"), (1, "22")],
        "Gap": [(1, "13")],
        "Blank": [(1, "15"), (None, "24"), (2, "33")],
        "Moved": [(1, "13"), (2, "22")],
        "Twice": [(1, "11"), (1, "22"), (2, "22")],
    }


def test_award_name_is_not_forward_filled_across_seasons(built):
    assert ("2022_23", None) in collect_sorted_rows(
        built.read(schemas.DIM_AWARDS), "season", "award"
    )


def test_fact_deduplicates_stats_and_links_awards_and_injuries_to_regular_season_only(
    built,
):
    columns = ["season_phase", "salary", "award_count", "injury_count"]
    actual = collect_sorted_rows(stat_lines_of(built, "Ari"), *columns)
    assert actual == [("Post", 300, 0, 0), ("Regular", 300, 2, 2)]
    assert collect_sorted_rows(built.read(schemas.MVP_STATS), "player") == [
        ("Ari",),
        ("Ari",),
    ]
    assert stat_lines_of(built, "ari").isEmpty()


def test_injury_counts_in_full_in_start_and_end_seasons_only(built):
    days_missed_df = marts.read_mart(built, schemas.DAYS_MISSED_BY_TEAM)
    assert collect_sorted_rows(
        days_missed_df, "team_name", "season", "avg_days_missed_by_player"
    ) == [
        ("Elks", "2020_21", 500.0),
        ("Elks", "2022_23", 500.0),
        ("Owls", "2021_22", 7.5),
    ]


def test_team_averages_include_both_phases_and_follow_report_order(built):
    averages = marts.read_mart(built, schemas.TEAM_BASIC_STATS).collect()
    assert [row.avg_player_points_per_game for row in averages] == [15.0, 4.0, None]


def test_best_paid_playoff_player_is_listed_and_counted_twice(built):
    actual = collect_sorted_rows(
        built.read(schemas.SALARIES_STATS), "best_paid_player", "avg_salary"
    )
    assert [(player, str(avg_salary)) for player, avg_salary in actual] == [
        ("Ari", "233.33")
    ] * 2


def test_foreign_key_coverage_detects_corrupt_dimension(spark):
    warehouse = build(spark)
    duplicate_teams_df = make_table_df(spark, schemas.DIM_TEAMS, [{"team_sk": 1}] * 2)
    warehouse.replace(schemas.DIM_TEAMS, duplicate_teams_df)
    assert ("dim_teams", 6, 5, 2, 0, 1, 1) in collect_sorted_rows(
        foreign_key_coverage(warehouse)
    )


def test_reload_preserves_other_partitions_and_drops_teams_without_stats(spark):
    warehouse = build(spark)

    def snapshot_unaffected_partition():
        same_season_other_phase = "season = '2021_22' AND season_phase = 'Regular'"
        partition_df = warehouse.read(schemas.FACT_STATS).filter(
            same_season_other_phase
        )
        return collect_sorted_rows(
            partition_df, "stats_sk", "player", "_metadata.file_path"
        )

    stat_lines = [
        line("Ari OWL", "40", phase="Post"),
        line("Di OWL", "2", season="2022_23"),
    ]
    pulls = [{**record, "pulled_at": CRAWL_START} for record in stat_lines]
    before = snapshot_unaffected_partition()
    apply_pulls(warehouse, make_table_df(spark, schemas.STAT_RELOADS, pulls))
    assert snapshot_unaffected_partition() == before
    assert [
        row[:3] for row in collect_sorted_rows(warehouse.read(schemas.TEAM_BASIC_STATS))
    ] == [
        ("Elks", "2020_21", None),
        ("Owls", "2021_22", 25.0),
        ("Owls", "2022_23", 2.0),
    ]
    assert ("Elks", "2022_23") not in collect_sorted_rows(
        warehouse.read(schemas.DAYS_MISSED_BY_TEAM), "team_name", "season"
    )
    surrogate_keys = collect_sorted_rows(warehouse.read(schemas.FACT_STATS), "stats_sk")
    assert len(set(surrogate_keys)) == len(surrogate_keys)


def test_incremental_season_merge_matches_full_rebuild_and_is_idempotent(
    spark, warehouse
):
    snapshots = [
        *(pay("Steady", year, "$1", None) for year in (1998, 1999, 2000)),
        *(pay("Raised", year, amount) for year, amount in ((1999, "$1"), (2000, "$2"))),
    ]
    contracts_df = history.select_primary_contracts(
        make_table_df(spark, schemas.SALARIES, snapshots)
    )
    for season in ("1998_99", "1999_00", "2000_01", "2000_01", "1999_00"):
        history.merge_season(warehouse, season, contracts_df)
    expected_df = history.build_contract_periods(contracts_df).drop("season_count")
    assert collect_sorted_rows(
        warehouse.read(history.SALARY_HISTORY)
    ) == collect_sorted_rows(expected_df)
    merged_df = history.read_history_with_merge_actions(warehouse, ["2000_01"])
    assert collect_sorted_rows(
        merged_df, "player", "start_season", "merge_result", "is_current"
    ) == [
        ("Raised", "1999_00", "kept", False),
        ("Raised", "2000_01", "inserted", True),
        ("Steady", "1998_99", "extended", True),
    ]


def test_dossier_counts_each_dimension_row_once(built):
    assert collect_sorted_rows(dossiers(built, "Ari")) == [
        ("Ari", "2021_22", ["Owls"], 300, ["MVP"], ["Sprain"], 15, False)
    ]
    assert collect_sorted_rows(dossiers(built, "Cy")) == [
        ("Cy", "2021_22", [], None, [], [], 0, False)
    ]
    assert dossiers(built).count() == 5


def test_position_mart_counts_each_salary_and_injury_once(spark):
    stat_lines = [*(line("Ari OWL", points) for points in "123"), line("Bo OWL", "6")]
    raw_rows = {
        **RAW_ROWS,
        schemas.PLAYER_STATS: [
            {**record, "pos": record["player_team"][0]} for record in stat_lines
        ],
        schemas.SALARIES: [
            pay("Ari", 2021, "$300"),
            pay("Bo", 2021, "$10"),
            pay("Bo", 2021, "$5"),
        ],
        schemas.INJURIES: [
            injury(name, "1 May 2022", None, "7") for name in ("Ari", "Bo")
        ],
    }
    warehouse = build(spark, raw_rows, fact.JOBS)
    mart_df = warehouse.read(
        create_mart(warehouse, "pay", POSITION_PAY_SQL, phase="Regular")
    )
    assert collect_sorted_rows(mart_df.drop("season", "season_type")) == [
        ("A", 3, 2, 300, 7),
        ("B", 1, 6, 15, 7),
    ]


def test_name_resolution_adds_links_without_double_counting_salary(spark):
    name_variants = {
        schemas.SALARIES: [pay("ARI", 2021, "$999"), pay("cy", 2021, "--")],
        schemas.AWARDS: [{"award": "Cup", "recipient": "Arí", "season": "2022"}],
        schemas.INJURIES: [injury("ari ", "1 May 2022", None, "1")],
    }
    raw_rows = {
        table: rows + name_variants.get(table, []) for table, rows in RAW_ROWS.items()
    }
    warehouse = build(spark, raw_rows, [resolved_names.RESOLVED_FACT_JOB])
    resolved_df = warehouse.read(resolved_names.RESOLVED_FACT)
    columns = [
        "player",
        "salary",
        "award_count",
        "injury_days",
        *resolved_names.GAIN_COLUMNS,
    ]
    assert collect_sorted_rows(resolved_df.filter("player <> 'Bo'"), *columns) == [
        ("Ari", 300, 0, 0, False, 0, 0),
        ("Ari", 300, 4, 16, False, 2, 1),
        ("Cy", None, 0, 0, True, 0, 0),
    ]
    assert list(resolved_names.count_links_gained(resolved_df).values()) == [1, 2, 1]
