"""Tests for exactly-once batch ingestion and file compaction. The log rows are synthetic."""

from datetime import timedelta
from unittest import mock

import pytest

from courtmart import schemas
from courtmart.plans.application import ingest
from courtmart.plans.application.upkeep import compact_tables
from courtmart.sources import compaction
from courtmart.sources.tables import Table
from tests.support import (
    CRAWL_START,
    frame,
    reopen_warehouse,
    collect_sorted_rows,
    make_table_df,
)

NOTES = Table("test", "notes", {"day": "string", "text": "string"}, ("day",))


@pytest.fixture
def batches(spark, configure):
    def make_log_record(message, hours):
        delivered_at = CRAWL_START + timedelta(hours=hours, seconds=61, microseconds=5)
        row = {"log_level": "info", "event_time": CRAWL_START, "message": message}
        return {**row, "delivered_at": delivered_at}

    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    logs = [
        make_log_record("twice", 1),
        make_log_record("twice", 1),
        make_log_record(None, 1),
        make_log_record(None, 2),
    ]
    events = [{"event_id": "a"}, {"command": "same"}, {"command": "same"}]
    return (
        ingest.assign_log_batches(make_table_df(spark, schemas.LOG_DELIVERIES, logs)),
        ingest.assign_event_batches(make_table_df(spark, schemas.USER_EVENTS, events)),
    )


@pytest.mark.parametrize("stopped_in", ingest.TABLES)
def test_retry_after_partial_write_does_not_lose_or_duplicate_rows(
    warehouse, batches, stopped_in
):
    table = ingest.TABLES[stopped_in]
    original_append = warehouse.append

    def append_with_failure(target, df, attempt):
        original_append(
            target,
            df.dropDuplicates(["batch_name"]) if target is table else df,
            attempt,
        )
        if target is table:
            raise OSError("lost")

    with mock.patch.object(warehouse, "append", append_with_failure), pytest.raises(
        OSError
    ):
        ingest.ingest(warehouse, *batches)
    files_before_retry = set(warehouse.read(table).inputFiles())
    restarted = reopen_warehouse(warehouse)
    for _ in range(2):
        ingest.ingest(restarted, *batches)
    expected_logs_run = 2 if stopped_in == "logs" else 1
    assert collect_sorted_rows(ingest.batch_report(restarted)) == [
        ("events", "with_id", 2, 1, 0),
        ("events", "without_id", 2, 2, 0),
        ("logs", "2025-07-01T01:01:01.000005", expected_logs_run, 2, 1),
        ("logs", "2025-07-01T02:01:01.000005", expected_logs_run, 0, 1),
    ]
    assert files_before_retry < set(restarted.read(table).inputFiles())
    assert (
        len(
            set(
                collect_sorted_rows(restarted.read(ingest.DELIVERED_EVENTS), "event_id")
            )
        )
        == 3
    )


def test_new_attempt_does_not_commit_files_from_killed_attempt(spark, warehouse):
    df = frame(spark, NOTES.schema, [("a", "once")])
    stale_task_path = f"{warehouse.path(NOTES)}/_temporary/0/task_1_0001_m_000000/day=a"
    df.drop("day").write.parquet(stale_task_path)
    warehouse.append(NOTES, df, attempt=1)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("a", "once")]


@pytest.fixture
def fragmented(spark, warehouse):
    for rows in ([("a", "x"), ("b", "y")], [("a", "x"), ("a", None)]):
        warehouse.append(NOTES, frame(spark, NOTES.schema, rows))
    return collect_sorted_rows(warehouse.read(NOTES))


def test_compaction_merges_small_files_and_skips_compact_partitions(
    warehouse, fragmented
):
    files_before = set(warehouse.read(NOTES).inputFiles())
    report_df = compact_tables(warehouse, {"notes": NOTES}).drop(
        "bytes_before", "bytes_after"
    )
    assert collect_sorted_rows(report_df) == [
        ("notes", "a", 3, 2, 2, 1),
        ("notes", "b", 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read(NOTES)) == fragmented
    (unchanged_file,) = files_before & set(warehouse.read(NOTES).inputFiles())
    assert "day=b" in unchanged_file


def test_large_partition_is_compacted_to_target_file_size(spark, warehouse):
    for start in range(0, 60_000, 10_000):
        ids_df = spark.range(start, start + 10_000)
        warehouse.append(
            NOTES, ids_df.selectExpr("'a' AS day", "md5(string(id)) AS text")
        )
    target_bytes = (
        compaction.partition_file_stats(warehouse, NOTES).first().bytes // 3 + 1
    )
    compaction.compact(warehouse, NOTES, target_bytes)
    files = set(
        collect_sorted_rows(
            warehouse.read(NOTES, "file_name", "file_size"), "file_name", "file_size"
        )
    )
    assert len(files) == 3 and all(size < 1.2 * target_bytes for _, size in files)


def test_compaction_loses_no_data_after_checksum_mismatch_or_crash(
    warehouse, fragmented
):
    def overwrite_with_failure(table, df):
        warehouse.empty_partition(table, {"day": "a"})
        raise OSError("lost")

    checksum_mismatch = mock.patch.object(compaction, "_checksum", side_effect=[1, 2])
    with checksum_mismatch, pytest.raises(RuntimeError, match="files were kept"):
        compaction.compact(warehouse, NOTES)
    with mock.patch.object(
        warehouse, "overwrite", overwrite_with_failure
    ), pytest.raises(OSError):
        compaction.compact(warehouse, NOTES)
    restarted = reopen_warehouse(warehouse)
    compaction.compact(restarted, NOTES)
    assert collect_sorted_rows(restarted.read(NOTES)) == fragmented
    assert len(restarted.read(NOTES).inputFiles()) == 2
