"""Updates to an existing warehouse: incremental crawl loads and season rollover."""

from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.plans.bronze import lists, page_loads
from courtmart.plans.bronze.batches import LoadLog
from courtmart.plans.build import JOBS, run_attempt, team_overview, with_dependents
from courtmart.plans.gold.marts import MartSettings
from courtmart.plans.gold.refresh import make_pull_job
from courtmart.plans.jobs import Job, downstream_of
from courtmart.sources.inputs import read_inputs
from courtmart.sources.warehouse import Warehouse

WHOLE_TABLE = "All"
_PARTITION_STATE_SCHEMA = pa.schema(
    {
        "partition_label": pa.string(),
        "crawl_date": pa.date32(),
        "written_in": pa.int32(),
    }
)


def add_crawls(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Load complete crawls, which may be late or redelivered, and refresh downstream tables.

    Raw partitions with no newer data are not rewritten.
    """
    load_jobs = list(page_loads.JOBS)
    if warehouse.exists(schemas.PAYROLL):
        load_jobs.append(page_loads.PAYROLL_LOAD)
    warehouse.mount_rows(schemas.PAGE_FETCHES, fetches)
    run_attempt(warehouse, with_dependents(warehouse, load_jobs))


def roll_over_season(
    warehouse: Warehouse,
    csv_files: DataFrame,
    stat_pulls: DataFrame,
    settings: MartSettings,
) -> None:
    """Load a new season's team list, season list and stat pulls, and roll the marts forward.

    Team and season surrogate keys can change for any season, so the fact table is fully rebuilt.
    The salary, award and injury dimensions are unchanged. The rollover is idempotent.
    """
    settings.store(warehouse.mount_rows(schemas.CSV_FILES, csv_files))
    run_attempt(
        warehouse, with_dependents(warehouse, [*lists.JOBS, make_pull_job(stat_pulls)])
    )


def partition_status(warehouse: Warehouse) -> DataFrame:
    """Report row counts per table, or per partition with its crawl date for page-loaded tables."""

    def get_table_status(job: Job) -> DataFrame:
        df = warehouse.read(job.table)
        job_name = F.lit(job.name).alias("job_name")
        row_count = F.count("*").alias("row_count")
        if job not in page_loads.JOBS:
            return df.select(
                job_name, F.lit(WHOLE_TABLE).alias("partition_label"), row_count
            )
        partition_state = [
            (
                "/".join(partition_values),
                page_loads.EPOCH + timedelta(microseconds=batch.as_of),
                batch.load,
            )
            for partition_values, batch in LoadLog(warehouse, job.table).holds.items()
        ]
        partition_state = pa.Table.from_pylist(
            [dict(zip(_PARTITION_STATE_SCHEMA.names, row)) for row in partition_state],
            _PARTITION_STATE_SCHEMA,
        )
        partition_label = F.concat_ws("/", *job.table.partition_by).alias(
            "partition_label"
        )
        partition_counts = df.groupBy(job_name, partition_label).agg(row_count)
        return partition_counts.join(
            warehouse.spark.createDataFrame(partition_state), "partition_label", "left"
        )

    statuses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(get_table_status, JOBS),
    )
    return statuses.select("job_name", *_PARTITION_STATE_SCHEMA.names, "row_count")


def season_rollover(
    spark: SparkSession,
    data_dir: str,
    first_season: str = "2020_21",
    last_season: str = "2024_25",
) -> DataFrame:
    """Build from the raw tables, roll over to the next season and return the mart overview."""
    warehouse = Warehouse.scratch(spark)
    warehouse.mount(data_dir, schemas.SALARIES, schemas.AWARDS, schemas.INJURIES)
    warehouse.copy_in(data_dir, schemas.TEAMS, schemas.SEASONS, schemas.PLAYER_STATS)
    run_attempt(warehouse, downstream_of(schemas.RAW_TABLES, JOBS))

    rollover_inputs = read_inputs(
        spark, data_dir, schemas.CSV_FILES, schemas.STAT_RELOADS
    )
    settings = MartSettings(first_season=first_season, last_season=last_season)
    roll_over_season(warehouse, *rollover_inputs, settings)
    overview = team_overview(warehouse)
    teams = warehouse.read(schemas.DIM_TEAMS)
    return overview.join(teams, "team_name").select(
        *overview.columns[:2], "team_sk", *overview.columns[2:]
    )
