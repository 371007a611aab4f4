"""Resumable build of all nineteen warehouse tables from CSV files and fetched pages."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas, storage
from courtmart.plans.bronze import audit, lists, page_loads
from courtmart.plans.gold import marts
from courtmart.plans.jobs import Job, downstream_of, run_jobs
from courtmart.plans.silver import dimensions, fact, resolved_names
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

JOBS = (*lists.JOBS, *page_loads.JOBS, *dimensions.JOBS, *fact.JOBS, *marts.JOBS)
# Jobs that no mart depends on; they run only on request.
OPTIONAL_JOBS = (
    page_loads.PAYROLL_LOAD,
    audit.QUARANTINE_JOB,
    audit.LOAD_AUDIT_JOB,
    dimensions.PLAYERS_JOB,
    fact.BRIDGE_JOB,
    resolved_names.RESOLVED_FACT_JOB,
)
ALL_JOBS = (*JOBS, *OPTIONAL_JOBS)
INPUTS = (schemas.CSV_FILES, schemas.PAGE_FETCHES)


class BuildLog:
    """Job completion state, persisted in the warehouse directory so that any process can read it.

    A job's marker file is cleared before the job starts and set to the attempt number only after
    its table is written, so a partially written table never counts as finished.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._counter = warehouse.notes_path("build/attempts")
        self._jobs = warehouse.notes_path("build/jobs")

    def finished(self) -> dict[str, int]:
        """Map each job whose table is up to date to the attempt that wrote it."""
        return {name: int(marker) for name, marker in self._notes().items() if marker}

    def require_inputs(self, jobs: Sequence[Job]) -> None:
        """Raise if the jobs read a stale or partially written table that none of them rebuilds."""
        markers = self._notes()
        inputs = {table for job in jobs for table in job.reads} - {
            job.table for job in jobs
        }
        names = [
            job.name
            for job in ALL_JOBS
            if job.table in inputs and markers.get(job.name) == ""
        ]
        if names:
            raise RuntimeError(
                f"These jobs must be finished first: {', '.join(names)}."
            )

    def mark_unfinished(self, stale_jobs: Sequence[Job]) -> None:
        """Clear the jobs' completion markers in reverse order."""
        markers = self._notes()
        for job in reversed(stale_jobs):
            if markers.get(job.name) != "":
                storage.write_text_file(self._spark, f"{self._jobs}/{job.name}", "")

    def begin_attempt(self, stale_jobs: Sequence[Job]) -> int:
        """Mark jobs as unfinished and return the new attempt number."""
        self.mark_unfinished(stale_jobs)
        attempt = int(storage.read_text_file(self._spark, self._counter) or 0) + 1
        storage.write_text_file(self._spark, self._counter, str(attempt))
        return attempt

    def record(self, job: Job, attempt: int) -> None:
        """Record that the job's table was written in this attempt."""
        storage.write_text_file(self._spark, f"{self._jobs}/{job.name}", str(attempt))

    def _notes(self) -> dict[str, str]:
        names = storage.list_names(self._spark, self._jobs)
        return {
            name: storage.read_text_file(self._spark, f"{self._jobs}/{name}")
            for name in names
        }


def build_warehouse(
    warehouse: Warehouse,
    data_dir: str,
    jobs: Sequence[Job] = JOBS,
    resume: bool = False,
    settings: marts.MartSettings | None = None,
) -> None:
    """Run ``jobs`` (default: all standard jobs) on the CSV files and page fetches in ``data_dir``.

    With ``resume``, jobs finished in an earlier attempt are skipped and their tables are unchanged.
    Changing ``settings`` invalidates the top-k marts.
    """
    log = BuildLog(warehouse)
    if settings and settings != marts.MartSettings.of(warehouse):
        log.mark_unfinished(marts.TOP_K_JOBS)
        settings.store(warehouse)
    finished = log.finished() if resume else {}
    pending = [job for job in jobs if job.name not in finished]
    stale = downstream_of([job.table for job in pending], ALL_JOBS)
    run_attempt(
        warehouse.mount(data_dir, *INPUTS),
        [job for job in jobs if job in (*pending, *stale)],
    )


def run_attempt(warehouse: Warehouse, jobs: Sequence[Job]) -> None:
    """Run jobs as one logged attempt, with the warehouse's mart settings.

    All other downstream jobs are marked as unfinished.
    """
    log = BuildLog(warehouse)
    settings = marts.MartSettings.of(warehouse)
    log.require_inputs(jobs)
    stale = downstream_of([job.table for job in jobs], ALL_JOBS)
    attempt = log.begin_attempt([*jobs, *(job for job in stale if job not in jobs)])
    configured_jobs = [settings.applied_to(job) for job in jobs]
    run_jobs(
        warehouse, configured_jobs, on_finished=lambda job: log.record(job, attempt)
    )


def with_dependents(warehouse: Warehouse, load_jobs: Sequence[Job]) -> list[Job]:
    """Return the load jobs and their downstream jobs, excluding optional ones never built."""
    stale = downstream_of([job.table for job in load_jobs], ALL_JOBS)
    return [
        *load_jobs,
        *(job for job in stale if job in JOBS or warehouse.exists(job.table)),
    ]


def build_status(warehouse: Warehouse) -> DataFrame:
    """Return the attempt that finished each job and its row count, or nulls if it is unfinished."""
    finished = BuildLog(warehouse).finished()

    def get_job_status(job: Job) -> DataFrame:
        is_finished = job.name in finished
        df = warehouse.read(job.table) if is_finished else warehouse.spark.range(0)
        return df.select(
            F.lit(job.name).alias("job_name"),
            F.lit(job.table.layer).alias("layer"),
            F.lit(finished.get(job.name)).cast("int").alias("finished_in"),
            F.when(F.lit(is_finished), F.count("*")).alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(get_job_status, JOBS))


def team_overview(warehouse: Warehouse) -> DataFrame:
    """Return one row per team and season with the key metrics of the seven marts."""
    join_keys = ["team_name", "season"]

    def read_as_flag(mart: Table, flag_col: str) -> DataFrame:
        return (
            warehouse.read(mart)
            .select(*join_keys, F.lit(True).alias(flag_col))
            .distinct()
        )

    salaries = warehouse.read(schemas.SALARIES_STATS).select(
        *join_keys, "avg_salary", "max_salary"
    )
    days = warehouse.read(schemas.DAYS_MISSED_BY_TEAM).select(
        *join_keys, "avg_days_missed_by_player"
    )
    mvps = warehouse.read(schemas.MVP_STATS).groupBy("season")
    return (
        warehouse.read(schemas.TEAM_BASIC_STATS)
        .join(salaries.distinct(), join_keys, "left")
        .join(days, join_keys, "left")
        .join(
            read_as_flag(schemas.MOST_SCORING_TEAMS, "top_scoring"), join_keys, "left"
        )
        .join(read_as_flag(schemas.SALARIES_RUNAWAY, "top_paying"), join_keys, "left")
        .join(
            read_as_flag(schemas.MOST_INJURED_TEAMS, "top_injured"), join_keys, "left"
        )
        .join(mvps.agg(F.count("*").alias("season_mvp_rows")), "season", "left")
        .fillna(False)
        .select(
            *join_keys,
            "avg_player_points_per_game",
            "avg_salary",
            "max_salary",
            "avg_days_missed_by_player",
            "top_scoring",
            "top_paying",
            "top_injured",
            F.coalesce("season_mvp_rows", F.lit(0)).alias("season_mvp_rows"),
        )
    )


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nineteen tables from an empty warehouse and return the overview of its marts."""
    warehouse = Warehouse.scratch(spark)
    build_warehouse(warehouse, data_dir)
    return team_overview(warehouse)
