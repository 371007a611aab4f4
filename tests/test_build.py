"""End-to-end CLI tests for the warehouse build: failure, resume and single-job runs."""

from dataclasses import replace
from graphlib import CycleError
from pathlib import Path

import pytest

from courtmart import schemas
from courtmart.cli import main
from courtmart.definitions import load_definition
from courtmart.plans.build import (
    JOBS,
    BuildLog,
    build_status,
    build_warehouse,
    team_overview,
)
from courtmart.plans.jobs import run_jobs
from courtmart.plans.silver.fact import FACT_JOB
from courtmart.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, collect_sorted_rows, sample_dir


def write_half_and_fail(warehouse, table, rows):
    FACT_JOB.write(warehouse, table, rows.filter("season_phase = 'Post'"))
    raise OSError("lost")


def list_parquet_files(base_dir: Path, pattern: str) -> set[Path]:
    return {
        file
        for directory in base_dir.glob(pattern)
        for file in directory.rglob("*.parquet")
    }


def test_build_resumes_from_failed_job(spark, tmp_path, capsys):
    data_dir = sample_dir("sf0.001")
    warehouse_dir = tmp_path / "ware house"

    def run_cli(command, *args):
        main(
            [
                command,
                "--warehouse",
                str(warehouse_dir),
                "--prefix",
                "restarted_",
                *args,
            ]
        )
        return capsys.readouterr().out

    warehouse = Warehouse(spark, warehouse_dir, "failed_")
    jobs_with_failure = [
        replace(job, write=write_half_and_fail) if job is FACT_JOB else job
        for job in JOBS
    ]
    with pytest.raises(OSError, match="lost"):
        build_warehouse(warehouse, data_dir, jobs_with_failure)
    assert len(BuildLog(warehouse).finished()) == 11
    assert (
        warehouse.exists(schemas.FACT_STATS) and not (warehouse_dir / "gold").exists()
    )
    assert run_cli("status").count("NULL") == 2 * 8

    with pytest.raises(RuntimeError, match="finished first: fact_stats"):
        run_cli("build", "--input", data_dir, "--only", "mvp_stats")

    finished_files = list_parquet_files(warehouse_dir, "bronze") | list_parquet_files(
        warehouse_dir, "silver/dim_*"
    )
    run_cli("build", "--input", data_dir, "--resume")
    assert (
        list_parquet_files(warehouse_dir, "bronze")
        | list_parquet_files(warehouse_dir, "silver/dim_*")
        == finished_files
    )
    assert sorted(BuildLog(warehouse).finished().values()) == [1] * 11 + [2] * 8
    restarted = Warehouse(spark, warehouse_dir, "restarted_")
    assert_matches_sql(
        team_overview(restarted), load_definition("warehouse_full_run"), data_dir
    )
    assert "|35 " in run_cli("sql", "SELECT count(*) FROM restarted_silver.dim_teams")

    row_counts = dict(
        collect_sorted_rows(build_status(restarted), "job_name", "row_count")
    )
    assert row_counts == {job.name: restarted.read(job.table).count() for job in JOBS}
    assert row_counts["dim_teams"] == 35

    run_cli("build", "--input", data_dir, "--only", "salaries_stats")
    finished_jobs = BuildLog(warehouse).finished()
    assert (
        finished_jobs["salaries_stats"] == 3 and "salaries_runaway" not in finished_jobs
    )

    run_cli("build", "--input", data_dir)
    assert set(BuildLog(warehouse).finished().values()) == {4}
    assert_matches_sql(
        team_overview(restarted), load_definition("warehouse_full_run"), data_dir
    )


def test_cyclic_job_dependencies_are_rejected(warehouse):
    with pytest.raises(CycleError):
        run_jobs(warehouse, [replace(FACT_JOB, reads=(schemas.FACT_STATS,))])


def test_report_is_written_before_scratch_cleanup(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    output_dir = str(tmp_path / "players")
    main(["report", "dim_players", "--input", data_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), load_definition("dim_players"), data_dir
    )
