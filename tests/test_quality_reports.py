"""Test data quality reports on synthetic rows against hand-computed results."""

from datetime import date

from courtmart import schemas
from courtmart.analysis.salaries.sources import find_salary_discrepancies
from courtmart.plans.bronze.audit import find_overwritten_pages
from courtmart.plans.silver.quality import rule_violations
from tests.support import (
    make_fetch,
    frame,
    collect_sorted_rows,
    salary_page,
    make_table_df,
)


def test_page_is_reported_overwritten_only_if_later_crawl_replaces_season_without_it(
    spark,
):
    fetches = [
        make_fetch(1, "salaries", salary_page("A"), url="again", day=1),
        make_fetch(2, "salaries", salary_page("B", "C"), url="failed later", day=1),
        make_fetch(
            3,
            "salaries",
            salary_page("D"),
            url="other season",
            day=1,
            menu_text="2000-2001",
        ),
        make_fetch(4, "salaries", salary_page("A"), url="again", day=2),
        make_fetch(5, "salaries", None, url="failed later", day=2),
        make_fetch(
            6, "salaries", None, url="other season", day=2, menu_text="2000-2001"
        ),
    ]
    overwritten_df = find_overwritten_pages(
        make_table_df(spark, schemas.PAGE_FETCHES, fetches)
    )
    assert collect_sorted_rows(
        overwritten_df, "url", "rows_lost", "last_loaded", "current_crawl"
    ) == [("failed later", 2, date(2025, 7, 1), date(2025, 7, 2))]


def test_salary_discrepancy_requires_both_sources_and_different_max_salaries(spark):
    reports = [
        *(
            ("Differs", "s", site, salary)
            for site, salary in (("salaries", 10), ("payroll", 7))
        ),
        *(("Agrees", "s", "salaries", salary) for salary in (3, 5)),
        ("Agrees", "s", "payroll", 5),
        ("One site", "s", "payroll", 5),
        ("One site", "s", "salaries", None),
    ]
    salaries_df = frame(
        spark, "player string, season string, site string, salary long", reports
    )
    assert collect_sorted_rows(find_salary_discrepancies(salaries_df)) == [
        ("Differs", "s", 10, 7, 3)
    ]


def test_rules_skip_rows_missing_required_values(spark):
    records = [
        {"fgm": "4", "fga": "3", "tpm": "1", "ftm": "2", "pts": "11.2"},
        {"fgm": "3", "fga": "3", "tpm": "1", "ftm": "2", "pts": "11"},
        {"fgm": "--", "fga": "3", "pts": "50"},
    ]
    violations_df = rule_violations(make_table_df(spark, schemas.PLAYER_STATS, records))
    assert collect_sorted_rows(
        violations_df.filter("checked_lines > 0").drop("season")
    ) == [
        ("field goals made within attempts", 2, 1),
        ("points add up", 2, 1),
        ("threes within field goals", 2, 0),
    ]
