"""Marts that analysts define in SQL over the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from courtmart import schemas
from courtmart.plans.silver.fact import build_star_schema
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

# The fact table has one row per stat line and contract, so salaries, injury days and stat lines
# are all repeated. This query counts each once per player and position. A player's contracts are
# summed, and a player listed at two positions counts in full at both.
POSITION_PAY_SQL = """
    WITH contracts AS (
        SELECT
            season_sk, pos, player,
            count(*) AS lines, count(pts) AS scored_lines, sum(pts) AS points,
            max(salary) AS salary, max(injury_days) AS injury_days
        FROM {silver}.fact_stats
        WHERE season_phase = :phase AND pos <> ''
        GROUP BY season_sk, pos, player, salary_sk
    ), players AS (
        SELECT
            season_sk, pos,
            max(lines) AS lines, max(scored_lines) AS scored_lines, max(points) AS points,
            sum(salary) AS salary, max(injury_days) AS injury_days
        FROM contracts
        GROUP BY season_sk, pos, player
    ), totals AS (
        SELECT
            season_sk, pos,
            sum(lines) AS line_count,
            try_divide(sum(points), sum(scored_lines)) AS avg_points,
            CAST(sum(salary) AS decimal(20, 0)) AS payroll,
            sum(injury_days) AS injury_days
        FROM players
        GROUP BY season_sk, pos
    )
    SELECT season, season_type, pos, line_count, avg_points, payroll, injury_days
    FROM totals JOIN {silver}.dim_seasons USING (season_sk)
"""


def create_mart(
    warehouse: Warehouse, name: str, sql: str, **parameters: object
) -> Table:
    """Create or replace the mart ``name`` from a query with ``:named`` parameters.

    ``{bronze}``, ``{silver}`` and ``{gold}`` are placeholders for the warehouse's namespaces.
    """
    for layer in ("bronze", "silver", "gold"):
        sql = sql.replace(f"{{{layer}}}", f"{warehouse.prefix}{layer}")
    return warehouse.create_as("gold", name, warehouse.spark.sql(sql, args=parameters))


def position_pay_mart(
    spark: SparkSession, data_dir: str, phase: str = "Regular"
) -> DataFrame:
    """Build the mart of scoring, payroll and injury days per position and calendar season."""
    warehouse = build_star_schema(spark, data_dir, schemas.FACT_STATS)
    return warehouse.read(
        create_mart(warehouse, "position_pay", POSITION_PAY_SQL, phase=phase)
    )
