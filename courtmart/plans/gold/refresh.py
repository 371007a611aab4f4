"""Incremental refresh of the fact table and the team mart after stat lines are reloaded."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.plans.bronze.batches import partition_filter
from courtmart.plans.bronze.reloads import get_latest_pulls, load_pulls
from courtmart.plans.build import BuildLog, run_attempt, with_dependents
from courtmart.plans.gold.marts import TEAM_MART_JOB, build_marts, team_averages
from courtmart.plans.jobs import Job, run_jobs
from courtmart.plans.silver.fact import FACT_JOB
from courtmart.sources.inputs import read_input
from courtmart.sources.warehouse import Warehouse


def get_pulled_periods(pulls: DataFrame) -> list[tuple[str, str]]:
    """Return the distinct (season, phase) partitions present in the pulls."""
    return pulls.select(*schemas.PERIOD).distinct().collect()


def make_pull_job(pulls: DataFrame) -> Job:
    """Create a job that loads the pulls into the raw stat table."""
    return Job("stats_reload", schemas.PLAYER_STATS, (), lambda: pulls, load_pulls)


def make_refresh_jobs(
    warehouse: Warehouse, periods: Collection[tuple[str, str]]
) -> list[Job]:
    """Create incremental fact and team mart jobs for the reloaded (season, phase) partitions.

    Only those fact partitions are overwritten. The mart aggregates both phases, so it rereads the
    affected seasons in full from the fact table and skips all other seasons.
    """
    is_reloaded = F.col("season").isin({season for season, _ in periods})

    def compute_fact_partitions(stats: DataFrame, *dimensions: DataFrame) -> DataFrame:
        return FACT_JOB.compute(
            stats.filter(partition_filter(schemas.PERIOD, periods)), *dimensions
        )

    def compute_team_mart(fact: DataFrame, teams: DataFrame) -> DataFrame:
        unchanged = warehouse.read(schemas.TEAM_BASIC_STATS).filter(~is_reloaded)
        return unchanged.unionByName(team_averages(fact.filter(is_reloaded), teams))

    write = partial(Warehouse.overwrite_partitions, grouped=True)
    return [
        replace(FACT_JOB, compute=compute_fact_partitions, write=write),
        replace(TEAM_MART_JOB, compute=compute_team_mart),
    ]


def apply_pulls(warehouse: Warehouse, pulls: DataFrame) -> None:
    """Load corrected pulls into a built warehouse and refresh all downstream tables.

    The fact table and the team mart are fully rebuilt only if an earlier run left them unfinished.
    """
    jobs = {job.name: job for job in with_dependents(warehouse, [make_pull_job(pulls)])}
    incremental = {
        job.name: job for job in make_refresh_jobs(warehouse, get_pulled_periods(pulls))
    }
    if incremental.keys() <= BuildLog(warehouse).finished().keys():
        jobs |= incremental
    run_attempt(warehouse, list(jobs.values()))


def marts_refresh_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered pulls and return the team mart with a ``refreshed`` flag per season."""
    warehouse = build_marts(spark, data_dir, schemas.TEAM_BASIC_STATS)
    pulls = read_input(spark, data_dir, schemas.STAT_RELOADS)
    periods = get_pulled_periods(pulls)
    warehouse.mount_rows(schemas.PLAYER_STATS, get_latest_pulls(pulls))
    run_jobs(warehouse, make_refresh_jobs(warehouse, periods))
    is_refreshed = F.col("season").isin({season for season, _ in periods})
    return warehouse.read(schemas.TEAM_BASIC_STATS).withColumn(
        "refreshed", is_refreshed
    )
