"""Test out-of-order crawls and pulls, settings changes and lookups on a built warehouse."""

from datetime import timedelta

import pytest

from courtmart import schemas
from courtmart.analysis.salaries.history import SALARY_HISTORY
from courtmart.cli import main
from courtmart.definitions import load_definition
from courtmart.plans.application.logs import LOGS
from courtmart.plans.bronze import page_loads
from courtmart.plans.bronze.injury_status import INJURY_STATUS
from courtmart.plans.bronze.reloads import PULLED_STATS, load_pulls
from courtmart.plans.build import JOBS, BuildLog
from courtmart.sources.warehouse import Warehouse
from tests.support import (
    CRAWL_START,
    assert_matches_sql,
    make_fetch,
    reopen_warehouse,
    collect_sorted_rows,
    salary_page,
    sample_dir,
    make_table_df,
)

DATA_DIR = sample_dir("sf0.001")


def make_pull_record(day, season, name):
    partition = {"season": season, "season_phase": "Regular"}
    return {"pulled_at": CRAWL_START + timedelta(day), "player_team": name, **partition}


def test_pulls_load_sequentially_and_older_pull_never_overwrites_newer(
    spark, warehouse, caplog
):
    def load_and_collect(target_warehouse, *records):
        load_pulls(
            target_warehouse,
            PULLED_STATS,
            make_table_df(spark, schemas.STAT_RELOADS, records),
        )
        return collect_sorted_rows(
            target_warehouse.read(PULLED_STATS), "season", "player_team"
        )

    initial_records = [
        make_pull_record(3, "a", "new"),
        make_pull_record(1, "a", "old"),
        make_pull_record(1, "b", "old"),
    ]
    with caplog.at_level("INFO", "courtmart"):
        assert load_and_collect(warehouse, *initial_records) == [
            ("a", "new"),
            ("b", "old"),
        ]
    assert [message.split(" of ")[-1] for message in caplog.messages] == [
        "2 rows",
        "1 rows",
    ]
    late_records = [
        make_pull_record(2, "a", "between"),
        make_pull_record(2, "b", "between"),
    ]
    assert load_and_collect(reopen_warehouse(warehouse), *late_records) == [
        ("a", "new"),
        ("b", "between"),
    ]


def test_crawl_is_reprocessed_only_when_late_fetches_arrive(
    spark, warehouse, monkeypatch
):
    def load_and_collect(*fetches):
        fetches_df = make_table_df(spark, schemas.PAGE_FETCHES, fetches)
        page_loads.SALARIES_LOAD.run(
            warehouse.mount_rows(schemas.PAGE_FETCHES, fetches_df)
        )
        return [
            name
            for (name,) in collect_sorted_rows(
                warehouse.read(schemas.SALARIES), "player_pos"
            )
        ]

    old_fetch = make_fetch(10, "salaries", salary_page("Old"), url="a", day=1)
    new_fetch = make_fetch(50, "salaries", salary_page("New"), url="a", day=2)
    late_fetch = make_fetch(60, "salaries", salary_page("Late"), url="b", day=2)
    assert load_and_collect(new_fetch) == ["New"]
    files_before = warehouse.read(schemas.SALARIES).inputFiles()
    assert load_and_collect(old_fetch) == ["New"]
    with monkeypatch.context() as patch:
        patch.delattr(page_loads, "site_pages")
        assert load_and_collect(old_fetch, new_fetch, new_fetch) == ["New"]
    assert warehouse.read(schemas.SALARIES).inputFiles() == files_before
    assert load_and_collect(old_fetch, new_fetch, late_fetch) == ["Late", "New"]
    empty_fetches = [
        make_fetch(n, "salaries", salary_page(), url=url, day=2)
        for n, url in enumerate("ab")
    ]
    assert load_and_collect(old_fetch, new_fetch, late_fetch, *empty_fetches) == ["Old"]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"), "built_")
    command(warehouse, "build", "--input", DATA_DIR, "--scoring-teams", "3")
    return warehouse


def command(warehouse, name, *args):
    main([name, "--warehouse", warehouse.location, "--prefix", warehouse.prefix, *args])


def test_reload_preserves_referential_integrity_and_persists_after_next_build(built):
    command(
        built,
        "build",
        "--input",
        DATA_DIR,
        "--only",
        "stats_injury_bridge",
        "dim_players",
    )
    crawled_rows = collect_sorted_rows(built.read(schemas.PLAYER_STATS))
    command(built, "reload", "--input", DATA_DIR)
    reloaded_rows = collect_sorted_rows(built.read(schemas.PLAYER_STATS))
    fact_df = built.read(schemas.FACT_STATS)
    assert reloaded_rows != crawled_rows
    bridge_rows = collect_sorted_rows(
        built.read(schemas.STATS_INJURY_BRIDGE), "stats_sk", "injury_sk"
    )
    assert bridge_rows == collect_sorted_rows(
        fact_df.selectExpr("stats_sk", "explode(injury_sks)")
    )
    assert built.read(schemas.DIM_PLAYERS).filter("last_season = '2025_26'").count()
    refreshed_rows = collect_sorted_rows(fact_df), collect_sorted_rows(
        built.read(schemas.TEAM_BASIC_STATS)
    )

    command(built, "update", "--input", DATA_DIR)
    assert collect_sorted_rows(built.read(schemas.PLAYER_STATS)) == reloaded_rows
    tables = (schemas.FACT_STATS, schemas.TEAM_BASIC_STATS)
    assert (
        tuple(collect_sorted_rows(built.read(table)) for table in tables)
        == refreshed_rows
    )
    assert {job.name for job in JOBS} < BuildLog(built).finished().keys()


def test_rollover_moves_season_window_and_preserves_other_settings(built):
    rollover_args = [
        "--first-season",
        "2023_24",
        "--last-season",
        "2024_25",
        "--injured-teams",
        "2",
    ]
    command(built, "rollover", "--input", DATA_DIR, *rollover_args)
    injured_teams = collect_sorted_rows(
        built.read(schemas.MOST_INJURED_TEAMS), "team_name", "season"
    )
    assert len({team for team, _ in injured_teams}) == 2
    assert {season for _, season in injured_teams} <= {"2023_24", "2024_25"}
    assert (
        len(
            set(
                collect_sorted_rows(built.read(schemas.MOST_SCORING_TEAMS), "team_name")
            )
        )
        == 3
    )


def test_lookup_and_report_commands_query_warehouse_without_rebuilding(built, capsys):
    player = (
        built.read(schemas.FACT_STATS)
        .filter("salary > 0 AND player <> ''")
        .first()
        .player
    )
    files_before = built.read(schemas.FACT_STATS).inputFiles()
    for lookup_type in ("dossier", "salaries", "stats"):
        command(built, "lookup", lookup_type, player)
        assert player in capsys.readouterr().out
    command(built, "lookup", "dossier", "Nobody")
    assert "Nobody" not in capsys.readouterr().out
    main(
        [
            "report",
            "player_salary_lookup",
            "--input",
            built.location,
            "--set",
            f"player={player}",
        ]
    )
    assert player in capsys.readouterr().out
    assert built.read(schemas.FACT_STATS).inputFiles() == files_before


def test_load_merge_ingest_and_compact_commands(spark, warehouse):
    for table in ("logs", "user_events", "user_events", "injury_status"):
        command(warehouse, "load", table, "--input", DATA_DIR)
    for seasons in ([], ["2024_25"]):
        command(warehouse, "merge-salaries", *seasons, "--input", DATA_DIR)
    command(warehouse, "ingest", "--input", DATA_DIR)
    command(warehouse, "compact")

    def read_table(name):
        return spark.table(f"{warehouse.prefix}{name}")

    assert_matches_sql(
        warehouse.read(LOGS), load_definition("logs_hourly_load"), DATA_DIR
    )
    events_df = read_table("application.user_events")
    assert (
        events_df.count() == 2 * read_table("application.delivered_events").count() > 0
    )
    assert len(events_df.inputFiles()) == 1
    assert (
        warehouse.read(INJURY_STATUS).count() and warehouse.read(SALARY_HISTORY).count()
    )
