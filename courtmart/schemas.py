"""Shared table definitions: inputs, the raw layer, the star schema and the reporting marts."""

from courtmart.functions.values import MONEY_TYPE
from courtmart.sources.tables import Table, text_columns

# Lineage columns for a scraped row. Together they identify the row and define the source order.
SOURCE_POSITION = {"page_id": "bigint", "row_idx": "int"}

# Stat line measures in page order, with the types used from the silver layer onward.
MEASURES = {
    "gp": "int",
    **dict.fromkeys(("mins", "pts"), "double"),
    **dict.fromkeys(("fgm", "fga", "fg_pct"), "double"),
    **dict.fromkeys(("tpm", "tpa", "tp_pct"), "double"),
    **dict.fromkeys(("ftm", "fta", "ft_pct"), "double"),
    **dict.fromkeys(("reb", "ast", "stl", "blk", "tov"), "double"),
    **dict.fromkeys(("dd2", "td3"), "int"),
}
STAT_CELLS = ("rk", "player_team", "pos", *MEASURES)
PERIOD = ("season", "season_phase")
SEASON_BOUNDS = ("season_start", "season_end")
SEASON_DATES = (
    *SEASON_BOUNDS,
    "playoff_start_date",
    "finals_start_date",
    "finals_end_date",
)

# Inputs: data delivered by editors, the crawler and the application.

CSV_FILES = Table("input", "csv_files", text_columns("file_name", "csv_text"))
INDEX_PAGES = Table(
    "input", "index_pages", {"page_id": "bigint", **text_columns("site", "url", "html")}
)
PAGE_FETCHES = Table(
    "input",
    "page_fetches",
    {
        "page_id": "bigint",
        "site": "string",
        "crawl_date": "date",
        "fetched_at": "timestamp",
        **text_columns("url", "menu_text", "envelope"),
    },
)
STAT_RELOADS = Table(
    "input",
    "stat_reloads",
    {**SOURCE_POSITION, **text_columns(*STAT_CELLS, *PERIOD), "pulled_at": "timestamp"},
)
APP_LOGS = Table(
    "input",
    "app_logs",
    {
        "log_level": "string",
        "event_time": "timestamp",
        "message": "string",
        "call_stack": "array<string>",
    },
)
LOG_DELIVERIES = Table(
    "input", "log_deliveries", {**APP_LOGS.columns, "delivered_at": "timestamp"}
)
USER_EVENTS = Table(
    "input",
    "user_events",
    {
        **text_columns("event_id", "username"),
        "userid": "bigint",
        **text_columns("api_version", "command"),
    },
)

# Bronze: raw rows, with all source values stored as strings.

TEAMS = Table("bronze", "teams", text_columns("abbreviation", "team_name"))
SEASONS = Table(
    "bronze",
    "seasons",
    text_columns(
        "season",
        *SEASON_DATES,
        "season_type",
        "season_length_days",
        "champion",
        "runner_up"
    ),
)
AWARDS = Table(
    "bronze",
    "awards",
    {**SOURCE_POSITION, **text_columns("award", "recipient", "stats", "season")},
    partition_by=("season",),
)
SALARIES = Table(
    "bronze",
    "salaries",
    {**SOURCE_POSITION, **text_columns("rk", "player_pos", "team", "salary", "season")},
    partition_by=("season",),
)
PAYROLL = Table(
    "bronze",
    "payroll",
    {
        **SOURCE_POSITION,
        **text_columns("rk", "player", "salary", "adjusted_salary", "season"),
    },
    partition_by=("season",),
)
INJURIES = Table(
    "bronze",
    "injuries",
    {
        **SOURCE_POSITION,
        **text_columns(
            "player", "team", "injured_on", "returned", "days_missed", "injury"
        ),
    },
    partition_by=("injury",),
)
PLAYER_STATS = Table(
    "bronze",
    "player_stats",
    {**SOURCE_POSITION, **text_columns(*STAT_CELLS, *PERIOD)},
    partition_by=PERIOD,
)
RAW_TABLES = (TEAMS, SEASONS, AWARDS, SALARIES, INJURIES, PLAYER_STATS)

# Silver: the star schema.

DIM_TEAMS = Table("silver", "dim_teams", {"team_sk": "int", **TEAMS.columns})
DIM_SEASONS = Table(
    "silver",
    "dim_seasons",
    {
        "season_sk": "int",
        "season": "string",
        **dict.fromkeys(SEASON_DATES, "date"),
        "season_type": "string",
        "season_length_days": "int",
        **text_columns("champion", "runner_up"),
    },
)
DIM_AWARDS = Table(
    "silver",
    "dim_awards",
    {
        "award_sk": "bigint",
        **SOURCE_POSITION,
        **text_columns("player", "award", "stats", "season"),
    },
)
DIM_INJURIES = Table(
    "silver",
    "dim_injuries",
    {
        "injury_sk": "bigint",
        **SOURCE_POSITION,
        **text_columns("player", "team"),
        "injured_on": "date",
        "returned": "date",
        "days_missed": "int",
        "injury": "string",
    },
)
DIM_SALARY = Table(
    "silver",
    "dim_salary",
    {
        "salary_sk": "bigint",
        **text_columns("player", "team"),
        "salary": MONEY_TYPE,
        **text_columns("start_season", "end_season", "current_season"),
    },
)
DIM_PLAYERS = Table(
    "silver",
    "dim_players",
    {
        "player_sk": "bigint",
        **text_columns("player", "first_season", "last_season"),
        "line_count": "bigint",
    },
)
FACT_STATS = Table(
    "silver",
    "fact_stats",
    {
        "stats_sk": "bigint",
        "player": "string",
        "team_sk": "int",
        "season_sk": "int",
        "salary_sk": "bigint",
        "salary": MONEY_TYPE,
        "award_sks": "array<bigint>",
        "award_count": "int",
        "injury_sks": "array<bigint>",
        "injury_count": "int",
        "injury_days": "bigint",
        "pos": "string",
        **MEASURES,
        **text_columns(*PERIOD),
    },
    partition_by=PERIOD,
)
STATS_INJURY_BRIDGE = Table(
    "silver",
    "stats_injury_bridge",
    {
        "stats_sk": "bigint",
        "injury_sk": "bigint",
        **text_columns("player", "season"),
        "team_sk": "int",
        **SOURCE_POSITION,
        "injury": "string",
        "injured_on": "date",
        "returned": "date",
        "days_missed": "int",
    },
)

# Gold: the reporting marts.

TEAM_BASIC_STATS = Table(
    "gold",
    "team_basic_stats",
    {
        **text_columns("team_name", "season"),
        "avg_player_points_per_game": "double",
        "avg_player_minutes_per_game": "double",
        "avg_player_assist_per_game": "double",
    },
)
MOST_SCORING_TEAMS = Table("gold", "most_scoring_teams", TEAM_BASIC_STATS.columns)
MVP_STATS = Table(
    "gold",
    "mvp_stats",
    {
        **text_columns("player", "pos"),
        "games_played": "int",
        "points": "double",
        "minutes_per_game": "double",
        "assists_per_game": "double",
        "rebounds_per_game": "double",
        "double_double": "int",
        "triple_double": "int",
        **text_columns("season", "award"),
    },
)
SALARIES_STATS = Table(
    "gold",
    "salaries_stats",
    {
        **text_columns("team_name", "season"),
        "avg_salary": "decimal(13,2)",
        "min_salary": MONEY_TYPE,
        "max_salary": MONEY_TYPE,
        "best_paid_player": "string",
    },
)
SALARIES_RUNAWAY = Table("gold", "salaries_runaway", SALARIES_STATS.columns)
DAYS_MISSED_BY_TEAM = Table(
    "gold",
    "days_missed_by_team",
    {
        "team_name": "string",
        "team_sk": "int",
        "season": "string",
        "avg_days_missed_by_player": "double",
        "season_length_days": "int",
    },
)
MOST_INJURED_TEAMS = Table("gold", "most_injured_teams", DAYS_MISSED_BY_TEAM.columns)
