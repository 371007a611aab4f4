"""Test that streaming matches batch results regardless of order, batching, restarts or crashes."""

from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courtmart import schemas, storage
from courtmart.catalog import STREAM_JOBS
from courtmart.definitions import load_definition
from courtmart.session import CLUSTER_SETTINGS
from courtmart.streaming import late_logs
from courtmart.streaming.bursts import BURSTS_JOB
from courtmart.streaming.salary_pages import SALARY_PAGES_JOB
from courtmart.streaming.totals import CURRENT_SALARY_JOB
from tests.support import (
    assert_matches_sql,
    make_fetch,
    collect_sorted_rows,
    salary_page,
    make_table_df,
)

LAYOUT_COLUMNS = ("batch_id", "crawl_date", "event_day")
UNORDERED_JOBS = {
    name: job
    for name, job in STREAM_JOBS.items()
    if job.source is not schemas.LOG_DELIVERIES
}


@pytest.mark.parametrize("job", UNORDERED_JOBS.values(), ids=list(UNORDERED_JOBS))
def test_stream_matches_batch_result_after_restart_and_replay(
    warehouse, rough_dir, tmp_path, configure, job
):
    if job is CURRENT_SALARY_JOB:
        configure(CLUSTER_SETTINGS)
    rows = pq.read_table(f"{rough_dir}/{job.source.name}.parquet")
    source_dir = tmp_path / f"{job.source.name}.parquet"
    source_dir.mkdir()
    warehouse.mount(rough_dir, *job.joins)

    def write_input_file(index):
        pq.write_table(
            rows.take(list(range(index, len(rows), 3))), source_dir / f"{index}.parquet"
        )

    def apply_and_crash(*args):
        job.apply(*args)
        raise OSError("lost before the batch was recorded")

    write_input_file(0)
    job.drain(warehouse, tmp_path)
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="lost before"):
        replace(job, apply=apply_and_crash).drain(warehouse, tmp_path)
    write_input_file(2)
    actual_df = job.drain(warehouse, tmp_path).drop(*LAYOUT_COLUMNS)
    definition_name = "bronze_salaries_load" if job is SALARY_PAGES_JOB else job.name
    assert_matches_sql(actual_df, load_definition(definition_name), rough_dir)


def test_micro_batches_limit_file_count_avoid_rewrites_and_clean_up_scratch(
    spark, warehouse, rough_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 24})
    rows = pq.read_table(f"{rough_dir}/salaries.parquet")
    source_dir = tmp_path / "salaries.parquet"
    source_dir.mkdir()
    scratch_dir = f"{storage.shared_folder(spark)}/courtmart"
    scratch_before = storage.list_names(spark, scratch_dir)

    def run_batch_and_list_files(name, batch):
        pq.write_table(batch, source_dir / f"{name}.parquet")
        return set(CURRENT_SALARY_JOB.drain(warehouse, tmp_path).inputFiles())

    files_before = run_batch_and_list_files("most", rows[20:])
    files_after = run_batch_and_list_files("few", rows[:20])
    assert len(files_before) <= 24
    assert files_before < files_after and len(files_after - files_before) == 1
    assert storage.list_names(spark, scratch_dir) == scratch_before


def test_watermarks_follow_deliveries_regardless_of_batch_boundaries(
    warehouse, rough_dir, tmp_path
):
    rows = pq.read_table(f"{rough_dir}/log_deliveries.parquet")
    # Drop far-future timestamps, which would mark all subsequent rows late and make the test trivial.
    rows = rows.filter(pc.year(pc.field("event_time")) < 2026).sort_by("delivered_at")
    job = late_logs.watermarked_job()
    source_dir = tmp_path / "in"
    reference_dir = tmp_path / "whole"
    (source_dir / "log_deliveries.parquet").mkdir(parents=True)
    reference_dir.mkdir()
    pq.write_table(rows, reference_dir / "log_deliveries.parquet")

    def apply_and_crash(*args):
        job.apply(*args)
        raise OSError("lost before the batch was recorded")

    for start, stop in pairwise([0, 130, 140, len(rows) * 2 // 3, len(rows)]):
        pq.write_table(
            rows[start:stop], source_dir / "log_deliveries.parquet" / f"{start}.parquet"
        )
        if start == 140:
            with pytest.raises(StreamingQueryException, match="lost before"):
                replace(job, apply=apply_and_crash).drain(warehouse, source_dir)
        else:
            job.drain(warehouse, source_dir)
    report_df = late_logs.hourly_report(warehouse)
    assert_matches_sql(
        report_df, load_definition("watermarked_log_counts"), reference_dir
    )
    assert not report_df.filter(
        "late_count > 0 AND row_count > 0 AND is_closed"
    ).isEmpty()


@pytest.fixture
def stream_fetches(spark, warehouse, tmp_path):
    def append_and_run(job, *fetches):
        fetches_df = make_table_df(spark, schemas.PAGE_FETCHES, fetches)
        fetches_df.write.mode("append").parquet(f"{tmp_path}/page_fetches.parquet")
        return job.drain(warehouse, tmp_path)

    return append_and_run


def test_late_fetch_merges_two_bursts_and_duplicate_fetch_is_ignored(stream_fetches):
    def make_fetch_at(second):
        return make_fetch(second, "stats", None, url="a")

    assert (
        stream_fetches(
            BURSTS_JOB, make_fetch_at(0), make_fetch_at(120), make_fetch_at(181)
        ).count()
        == 3
    )
    bursts_df = stream_fetches(BURSTS_JOB, make_fetch_at(60), make_fetch_at(120))
    actual = collect_sorted_rows(bursts_df.selectExpr("attempts", "last_at - first_at"))
    assert actual == [(1, timedelta(0)), (3, timedelta(seconds=120))]


def test_late_pages_are_resolved_by_fetch_time_without_overwriting_newer_crawl(
    stream_fetches,
):
    def stream_page(page_id, *players, **fetch_kwargs):
        page = make_fetch(page_id, "salaries", salary_page(*players), **fetch_kwargs)
        return [
            name
            for (name,) in collect_sorted_rows(
                stream_fetches(SALARY_PAGES_JOB, page), "player_pos"
            )
        ]

    assert stream_page(50, "New", url="a", day=2) == ["New"]
    assert stream_page(10, "Old", url="a", day=1) == ["New"]
    assert stream_page(40, url="a", day=2) == ["Old"]
    assert stream_page(5, "Elsewhere", url="a", day=1, menu_text="2000-2001") == [
        "Elsewhere"
    ]
