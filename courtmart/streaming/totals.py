"""Running aggregates held in Spark's state store. Each batch upserts the groups it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.analysis.salaries.history import (
    contract_precedence,
    parse_valid_salaries,
)
from courtmart.functions.hours import day_label, hour_start
from courtmart.functions.values import MONEY_TYPE
from courtmart.plans.application.logs import valid_logs
from courtmart.plans.silver.stat_lines import parse_stat_lines, with_team_name
from courtmart.sources.change_logs import ChangeLog
from courtmart.sources.merges import upsert
from courtmart.sources.tables import Table, text_columns
from courtmart.sources.warehouse import Warehouse
from courtmart.streaming.jobs import StreamJob, run_stream_into_scratch

LIVE_TEAM_STATS = Table(
    "live",
    "team_stats",
    {
        **text_columns("team_name", *schemas.PERIOD),
        "line_count": "bigint",
        **dict.fromkeys(("avg_points", "avg_minutes", "avg_assists"), "double"),
        "top_scorer": "string",
    },
    partition_by=("season",),
)
CURRENT_SALARY = ChangeLog.declare(
    "live",
    "current_salary",
    {
        **text_columns("player", "season", "team"),
        "salary": MONEY_TYPE,
        "peak_salary": MONEY_TYPE,
        "season_count": "int",
    },
    key=["player"],
)
HOURLY_LOGS = Table(
    "live",
    "hourly_logs",
    {
        "hour_start": "timestamp",
        "log_level": "string",
        "row_count": "bigint",
        "with_stack": "bigint",
        "last_event_time": "timestamp",
        "event_day": "string",
    },
    partition_by=("event_day",),
)


def team_scoring(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the stat line count, averages and top scorer per known team, season and phase."""
    points = F.col("pts")
    top_scoring_line = F.min(F.when(points.isNotNull(), F.struct(-points, "player")))
    return (
        with_team_name(parse_stat_lines(stats), teams)
        .groupBy("team_name", *schemas.PERIOD)
        .agg(
            F.count("*").alias("line_count"),
            F.avg(points).alias("avg_points"),
            F.avg("mins").alias("avg_minutes"),
            F.avg("ast").alias("avg_assists"),
            top_scoring_line["player"].alias("top_scorer"),
        )
    )


def latest_contracts(salaries: DataFrame) -> DataFrame:
    """Return each player's main contract in their latest season, peak salary and season count."""
    precedence = F.struct("season", contract_precedence())
    latest_contract = F.max_by(F.struct("season", "team", "salary"), precedence)
    return (
        parse_valid_salaries(salaries)
        .groupBy("player")
        .agg(
            latest_contract.alias("latest"),
            F.max("salary").alias("peak_salary"),
            F.size(F.collect_set("season")).alias("season_count"),
        )
        .select("player", "latest.*", "peak_salary", "season_count")
    )


def hourly_counts(logs: DataFrame) -> DataFrame:
    """Count valid log rows by event-time hour (UTC) and log level."""
    return (
        valid_logs(logs)
        .groupBy(hour_start(F.col("event_time")).alias("hour_start"), "log_level")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.array_size("call_stack") > 0).alias("with_stack"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def _upsert_team_stats(warehouse: Warehouse, changed: DataFrame, batch_id: int) -> None:
    upsert(warehouse, LIVE_TEAM_STATS, changed, ["team_name", *schemas.PERIOD])


def _upsert_hourly_counts(
    warehouse: Warehouse, changed: DataFrame, batch_id: int
) -> None:
    updates_df = changed.withColumn("event_day", day_label(F.col("hour_start")))
    upsert(warehouse, HOURLY_LOGS, updates_df, ["hour_start", "log_level"])


TEAM_STATS_JOB = StreamJob(
    "stream_team_stats",
    LIVE_TEAM_STATS,
    schemas.PLAYER_STATS,
    team_scoring,
    _upsert_team_stats,
    joins=(schemas.TEAMS,),
)
CURRENT_SALARY_JOB = StreamJob(
    "stream_current_salary",
    CURRENT_SALARY,
    schemas.SALARIES,
    latest_contracts,
    CURRENT_SALARY.upsert,
)
HOURLY_LOGS_JOB = StreamJob(
    "stream_logs_hourly",
    HOURLY_LOGS,
    schemas.APP_LOGS,
    hourly_counts,
    _upsert_hourly_counts,
)


def stream_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stat lines in ``data_dir`` and return team scoring averages."""
    return run_stream_into_scratch(spark, data_dir, TEAM_STATS_JOB)


def stream_current_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the salary rows in ``data_dir`` and return each player's latest team and salary."""
    return run_stream_into_scratch(spark, data_dir, CURRENT_SALARY_JOB)


def stream_logs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application logs in ``data_dir`` and return counts per hour and log level."""
    return run_stream_into_scratch(spark, data_dir, HOURLY_LOGS_JOB).drop("event_day")
