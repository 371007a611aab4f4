"""Compare every job expressible in SQL with its SQL definition, using edge-case input data."""

import pytest

from courtmart.analysis.injuries import absences, kinds
from courtmart.analysis.players import honours, performance
from courtmart.analysis.salaries import history, moves, payrolls, sources
from courtmart.definitions import load_definition
from courtmart.plans import build, updates
from courtmart.plans.application import logs
from courtmart.plans.bronze import audit, injury_status, lists, page_loads, reloads
from courtmart.plans.crawl import deliveries, discovery
from courtmart.plans.gold import marts, refresh, sql_marts
from courtmart.plans.silver import dimensions, fact, lookups, quality, stat_lines
from courtmart.streaming import bursts, salary_pages, totals, unique_events
from tests.support import assert_matches_sql

QUERIES = [
    lists.bronze_teams_load,
    lists.bronze_seasons_load,
    page_loads.bronze_awards_load,
    page_loads.bronze_salaries_load,
    page_loads.bronze_injuries_load,
    page_loads.bronze_stats_load,
    page_loads.bronze_payroll_load,
    logs.logs_hourly_load,
    dimensions.dim_teams,
    dimensions.dim_seasons,
    dimensions.dim_awards,
    dimensions.dim_injuries,
    dimensions.dim_salary,
    lookups.player_salary_lookup,
    lookups.player_stats_lookup,
    marts.team_basic_stats,
    marts.most_scoring_teams,
    marts.mvp_stats,
    marts.salaries_stats,
    marts.salaries_runaway,
    marts.days_missed_by_team,
    marts.most_injured_teams,
    build.warehouse_full_run,
    updates.season_rollover,
    lookups.player_dossiers,
    refresh.marts_refresh_after_reload,
    reloads.stats_reload_changes,
    injury_status.injury_status_upsert,
    sources.salary_sources_union,
    logs.logs_literal_insert,
    logs.logs_level_scan,
    deliveries.fetched_pages,
    audit.page_quarantine,
    audit.load_audit,
    audit.page_header_discovery,
    discovery.discover_season_urls,
    discovery.discover_stat_periods,
    discovery.discover_injury_links,
    discovery.discover_payroll_links,
    discovery.salary_pagination,
    deliveries.crawl_gaps,
    stat_lines.stats_typed,
    dimensions.dim_players,
    history.season_salaries,
    history.salary_spells,
    kinds.injury_months_sql,
    quality.salary_version_overlaps,
    quality.fact_link_coverage,
    quality.stats_value_profile,
    performance.player_careers,
    performance.season_leaders,
    performance.playoff_lift,
    payrolls.payroll_rollup,
    payrolls.champion_payroll_rank,
    payrolls.salary_per_point,
    moves.team_moves,
    honours.award_streaks,
    absences.injury_absences,
    absences.injury_days_by_season,
    absences.salary_lost_to_injury,
    absences.injured_per_day,
    kinds.injury_type_summary,
    totals.stream_team_stats,
    totals.stream_current_salary,
    totals.stream_logs_hourly,
    unique_events.stream_events_dedup,
    bursts.stream_fetch_bursts,
    audit.pages_lost_on_reload,
    sources.salary_source_disagreements,
    quality.stat_rule_violations,
    sql_marts.position_pay_mart,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, rough_dir, query):
    assert_matches_sql(
        query(spark, rough_dir), load_definition(query.__name__), rough_dir
    )


def test_streamed_salary_pages_match_batch_load(spark, rough_dir):
    streamed_df = salary_pages.stream_salary_pages(spark, rough_dir)
    assert_matches_sql(streamed_df, load_definition("bronze_salaries_load"), rough_dir)


def test_fact_and_bridge_match_sql_definitions_with_stable_surrogate_keys(
    spark, rough_dir
):
    fact_df = fact.fact_stats(spark, rough_dir)
    bridge_df = fact.stats_injury_bridge(spark, rough_dir)
    assert_matches_sql(
        fact_df.drop("stats_sk"), load_definition("fact_stats"), rough_dir
    )
    assert_matches_sql(
        bridge_df.drop("stats_sk"), load_definition("stats_injury_bridge"), rough_dir
    )
    assert fact_df.select("stats_sk").dropna().distinct().count() == fact_df.count()
    injury_links_df = fact_df.selectExpr("stats_sk", "explode(injury_sks)")
    assert injury_links_df.exceptAll(
        bridge_df.select("stats_sk", "injury_sk")
    ).isEmpty()
