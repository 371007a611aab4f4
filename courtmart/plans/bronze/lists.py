"""Loads for the two manually maintained reference lists. Each new version is a full overwrite."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtmart import schemas
from courtmart.plans.jobs import Job
from courtmart.sources.csv_files import read_delivered_csv
from courtmart.sources.inputs import read_input
from courtmart.sources.warehouse import Warehouse

# Mappings from CSV header fields to table columns.
TEAM_FIELDS = {"Abbreviation": "abbreviation", "Name": "team_name"}
SEASON_FIELDS = {name: name for name in schemas.SEASONS.columns}

TEAMS_LOAD = Job(
    "bronze_teams_load",
    schemas.TEAMS,
    (schemas.CSV_FILES,),
    partial(read_delivered_csv, file_name="teams.csv", fields=TEAM_FIELDS),
)
SEASONS_LOAD = Job(
    "bronze_seasons_load",
    schemas.SEASONS,
    (schemas.CSV_FILES,),
    partial(read_delivered_csv, file_name="seasons.csv", fields=SEASON_FIELDS),
)
JOBS = (TEAMS_LOAD, SEASONS_LOAD)


def bronze_teams_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw team table with the delivered CSV file and return the result."""
    return _load_next_version(spark, data_dir, TEAMS_LOAD)


def bronze_seasons_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw season calendar with the delivered CSV file and return the result."""
    return _load_next_version(spark, data_dir, SEASONS_LOAD)


def _load_next_version(spark: SparkSession, data_dir: str, job: Job) -> DataFrame:
    warehouse = Warehouse.scratch(spark).mount(data_dir, schemas.CSV_FILES)
    warehouse.replace(job.table, read_input(spark, data_dir, job.table))
    job.run(warehouse)
    return warehouse.read(job.table)
