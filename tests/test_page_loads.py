"""Test ingestion of fetch attempts and CSV files into raw tables. All inputs are synthetic."""

import logging

import pytest

from courtmart import schemas
from courtmart.plans.bronze import audit
from courtmart.plans.bronze.injury_status import (
    INJURY_STATUS,
    upsert_crawl,
    upsert_crawls,
)
from courtmart.plans.bronze.lists import TEAM_FIELDS
from courtmart.plans.bronze.page_loads import SALARIES_LOAD, get_latest_crawl_rows
from courtmart.plans.crawl import deliveries, discovery
from courtmart.sources import sites
from courtmart.sources.csv_files import read_delivered_csv
from courtmart.sources.fetches import unwrap_envelope
from tests.support import (
    make_fetch,
    frame,
    html_row,
    collect_sorted_rows,
    salary_page,
    make_table_df,
)


@pytest.fixture
def fetches(spark):
    return lambda *attempts: make_table_df(spark, schemas.PAGE_FETCHES, attempts)


def test_only_well_formed_envelopes_with_a_text_response_succeed(spark):
    valid = '{"status": "ok", "solution": {"response": "\\u00e9"}}'
    expected = {
        valid: "é",
        f" {valid}\n": "é",
        '{"status": "ERROR", "solution": {"status": "error", "response": ""}}': "",
        '{"solution": {"response": "null"}}': "null",
        valid.replace("ok", "error"): None,
        valid.replace('"', "'"): None,
        **dict.fromkeys(
            [valid[:-1], valid + "}", valid + " x", f"[{valid}]", "null", "", None]
        ),
        **{
            f'{{"solution": {{"response": {value}}}}}': None
            for value in ("null", "5", "{}")
        },
    }
    envelopes = frame(spark, "given string, envelope string", zip(expected, expected))
    assert dict(unwrap_envelope(envelopes).collect()) == expected


def test_large_response_is_not_truncated(spark):
    envelope = (
        """concat('{"solution": {"response": "', repeat('x', 25000000 + id), '"}}')"""
    )
    envelope_df = spark.range(1).selectExpr(f"{envelope} AS envelope")
    assert (
        unwrap_envelope(envelope_df).selectExpr("length(html)").first()[0] == 25_000_000
    )


def test_fetch_summary_keeps_earliest_success_and_deduplicates_attempts(fetches):
    attempts = fetches(
        make_fetch(1, "stats", None, url="a"),
        make_fetch(1, "stats", None, url="a"),
        make_fetch(5, "stats", "tied", url="a", second=3),
        make_fetch(4, "stats", "first", url="a", second=3),
        make_fetch(2, "stats", "later", url="a", second=9),
        make_fetch(6, "stats", None, url="b"),
    )
    actual = collect_sorted_rows(
        deliveries.summarize_fetch_attempts(attempts),
        "url",
        "attempts",
        "failures",
        "html",
    )
    assert actual == [("a", 4, 1, "first"), ("b", 1, 1, None)]


def test_award_cells_are_chunked_into_records_and_incomplete_record_is_quarantined(
    fetches,
):
    page = html_row(
        "Title", *sites.AWARDS_HEADER, "MVP", "Ari", "", "", "Bo", "x", "", "odd"
    )
    attempts = fetches(
        make_fetch(1, "awards", page),
        make_fetch(2, "awards", html_row("Title", "PRIZE")),
    )
    loaded = collect_sorted_rows(
        get_latest_crawl_rows(attempts, sites.AWARDS),
        "row_idx",
        "award",
        "recipient",
        "stats",
    )
    assert loaded == [(0, "MVP", "Ari", None), (1, None, "Bo", "x")]
    assert collect_sorted_rows(
        audit.rejects(attempts), "page_id", "row_idx", "reason", "cells"
    ) == [
        (1, 2, "cell_count", ["", "odd"]),
        (2, -1, "header", ["PRIZE"]),
    ]


def test_stats_table_halves_are_zipped_and_unpaired_row_is_ignored(fetches):
    row_attrs = 'class="Table__TR--sm Table__TR"'
    page = (
        html_row(*sites.STATS_HEADER, tag="th")
        + html_row("1", "<a>Ari</a><span>AAA</span>", attributes=row_attrs)
        + html_row("2", "Bo <span>BBB</span>", attributes=row_attrs)
        + html_row("Advert", attributes='class="Table__TR--sm"')
        + html_row("PG", *"1" * 19, attributes=row_attrs)
        + html_row("C", *"2" * 19, attributes=row_attrs)
        + html_row("Totals", attributes=row_attrs)
    )
    attempts = fetches(make_fetch(1, "stats", page, menu_text="2021-22 Postseason"))
    assert collect_sorted_rows(
        get_latest_crawl_rows(attempts, sites.STATS),
        "player_team",
        "td3",
        *schemas.PERIOD,
    ) == [
        ("Ari AAA", "1", "2021_22", "Post"),
        ("Bo BBB", "2", "2021_22", "Post"),
    ]
    assert audit.rejects(attempts).isEmpty()


def test_crawl_overwrites_only_season_partitions_with_incoming_rows(
    warehouse, fetches, caplog
):
    def load(*attempts):
        SALARIES_LOAD.write(
            warehouse, schemas.SALARIES, SALARIES_LOAD.compute(fetches(*attempts))
        )
        return collect_sorted_rows(
            warehouse.read(schemas.SALARIES), "season", "player_pos"
        )

    load(
        make_fetch(1, "salaries", salary_page("Ari", "Bo"), menu_text="a"),
        make_fetch(2, "salaries", salary_page("Cy"), menu_text="b"),
    )
    refetch = [
        make_fetch(3, "salaries", salary_page("Di"), menu_text="a", day=2),
        make_fetch(4, "salaries", salary_page(), menu_text="b", day=2),
    ]
    with caplog.at_level(logging.INFO, "courtmart"):
        assert load(*refetch) == load(*refetch) == load() == [("a", "Di"), ("b", "Cy")]
    assert "batch a of 2025-07-02 has 1 rows" in caplog.text
    assert "batch b of 2025-07-02 has 0 rows, skipped" in caplog.text


def test_upsert_applies_newer_crawl_and_ignores_stale_replay(warehouse, fetches):
    def make_crawl(day, *reports):
        rows = (
            html_row(player, "Owls", "1 May 2025", returned, "")
            for player, returned in reports
        )
        page = html_row(*sites.INJURIES_HEADER, tag="th") + "".join(rows)
        return make_fetch(day, "injuries", page, day=day)

    first = make_crawl(1, ("Ari", "TBD"), ("Bo", "TBD"))
    second = make_crawl(2, ("Ari", "x"), ("Ari", "back"))
    upsert_crawls(warehouse, fetches(first, second))
    upsert_crawl(warehouse, fetches(first))
    first_date = first["crawl_date"]
    second_date = second["crawl_date"]
    stored = collect_sorted_rows(
        warehouse.read(INJURY_STATUS), "player", "returned", "first_seen", "last_seen"
    )
    assert stored == [
        ("Ari", "back", first_date, second_date),
        ("Bo", "TBD", first_date, first_date),
    ]


def test_pagination_yields_only_urls_after_current_page(fetches):
    pagers = {
        "x/salaries": " 1 of 3\n",
        "y": "2 of 3",
        "a": "1 of 1",
        "b": "3 of 1",
        "c": "1 of x",
    }
    attempts = [
        make_fetch(
            index, "salaries", f'<p class="big page-numbers">{text}</p>', url=url
        )
        for index, (url, text) in enumerate(pagers.items())
    ]
    actual = collect_sorted_rows(
        discovery.extract_salary_page_urls(fetches(*attempts)), "target_url"
    )
    assert actual == [("x/salaries/_/page/2",), ("x/salaries/_/page/3",), ("y/page/3",)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('Name,Abbreviation\r\n"Owls, ""Old""",NA\r\n\r\n', [("NA", 'Owls, "Old"')]),
        (
            "Abbreviation,Name\nA, Öwls \r\n  \n#B\nC,",
            [("#B", None), ("A", " Öwls "), ("C", None)],
        ),
        ('Abbreviation,Name\nA,"two\nlines"\nB,""', [("A", "two\nlines"), ("B", None)]),
        (
            '﻿Abbreviation,Name\nA,back\\slash\nB,6" pins',
            [("A", "back\\slash"), ("B", '6" pins')],
        ),
        ("Abbreviation,Name\n", []),
    ],
)
def test_csv_fields_are_read_by_name_and_preserved_verbatim(spark, text, expected):
    files_df = frame(
        spark, schemas.CSV_FILES.schema, [("teams.csv", text), ("other.csv", "x\ny")]
    )
    assert (
        collect_sorted_rows(read_delivered_csv(files_df, "teams.csv", TEAM_FIELDS))
        == expected
    )


def test_missing_csv_file_raises_instead_of_truncating_table(spark):
    with pytest.raises(FileNotFoundError):
        read_delivered_csv(
            frame(spark, schemas.CSV_FILES.schema, []), "teams.csv", TEAM_FIELDS
        )
