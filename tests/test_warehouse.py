"""Test warehouse table overwrites, appends, merges, reopening and crash recovery."""

import logging
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from courtmart import schemas, storage
from courtmart.catalog import register_warehouse
from courtmart.plans.gold.sql_marts import create_mart
from courtmart.sources import change_logs
from courtmart.sources.inputs import read_input
from courtmart.sources.merges import rewrite_partitions, upsert
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from tests.support import frame, reopen_warehouse, collect_sorted_rows, sample_dir

SCORES = Table(
    "test", "scores", {"part": "string", "name": "string", "score": "int"}, ("part",)
)
UNPARTITIONED_SCORES = Table("test", "flat", SCORES.columns)


@pytest.fixture
def scores(spark):
    return lambda *rows: frame(spark, SCORES.schema, rows)


def list_partition_files(warehouse, partition_value):
    return {
        file
        for file in warehouse.read(SCORES).inputFiles()
        if f"part={partition_value}/" in file
    }


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
@pytest.mark.parametrize("table", [SCORES, UNPARTITIONED_SCORES], ids=str)
def test_replace_overwrites_entire_table(
    warehouse, scores, configure, table, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    warehouse.replace(table, scores(("a", "x", 1), ("b", "y", 2)))
    warehouse.replace(table, scores(("b", "z", 3)).select("score", "name", "part"))
    assert collect_sorted_rows(warehouse.read(table)) == [("b", "z", 3)]
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(table)) == [
        ("b", "z", 3)
    ]


def test_load_batch_overwrites_only_affected_partitions_and_skips_empty_batch(
    warehouse, scores, caplog
):
    warehouse.load_batch(SCORES, scores(("a", "x", 1), ("b", "y", 2)))
    files_before = list_partition_files(warehouse, "a")
    with caplog.at_level(logging.INFO, "courtmart"):
        warehouse.load_batch(SCORES, scores(("b", "z", 3), ("c", "w", 4)))
        warehouse.load_batch(SCORES, scores())
    assert collect_sorted_rows(warehouse.read(SCORES)) == [
        ("a", "x", 1),
        ("b", "z", 3),
        ("c", "w", 4),
    ]
    assert files_before and list_partition_files(warehouse, "a") == files_before
    assert "batch of 2 rows" in caplog.text and "skipped" in caplog.text


def test_edge_case_partition_values_are_preserved_after_reopening(warehouse, scores):
    rows = [
        (value, "x", 1)
        for value in sorted(["", " ", "007", "2022", "a/b:%41", "É", "E", "e"])
    ]
    warehouse.append(SCORES, scores(*rows))
    assert (
        collect_sorted_rows(warehouse.read(SCORES))
        == collect_sorted_rows(reopen_warehouse(warehouse).read(SCORES))
        == rows
    )


def test_table_can_be_created_and_replaced_from_query(spark, warehouse):
    create_mart(warehouse, "answer", "SELECT :start AS old", start=1)
    table = create_mart(
        warehouse, "answer", "SELECT string(old + 1) AS `FG%` FROM {gold}.answer"
    )
    reopened = register_warehouse(
        spark, warehouse.location, f"{warehouse.prefix}again_"
    )
    assert spark.table(reopened.name(table)).first().asDict() == {"FG%": "2"}
    with pytest.raises(ValueError, match="not a valid table name"):
        create_mart(warehouse, "../bronze", "SELECT 1 AS one")


def test_rejects_invalid_operations(spark, warehouse, scores, tmp_path):
    with pytest.raises(LookupError, match="has not been built"):
        warehouse.read(SCORES)
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.overwrite_partitions(UNPARTITIONED_SCORES, scores())
    with pytest.raises(PermissionError):
        warehouse.mount(sample_dir("sf0.001"), schemas.TEAMS).recreate(schemas.TEAMS)
    warehouse.create(SCORES)
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, tmp_path, warehouse.prefix).create(SCORES)


def test_rejects_directory_with_non_warehouse_data(spark, tmp_path):
    (tmp_path / "bronze" / "teams").mkdir(parents=True)
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, tmp_path)


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(
    warehouse, scores
):
    upsert(
        warehouse, SCORES, scores(("a", "x", 1), ("b", "y", 2), ("b", "z", 3)), ["name"]
    )
    files_before = list_partition_files(warehouse, "a")
    upsert(warehouse, SCORES, scores(("b", "y", 9), ("c", "w", 4)), ["name"])
    scores_by_name = dict(collect_sorted_rows(warehouse.read(SCORES), "name", "score"))
    assert (
        scores_by_name == {"w": 4, "x": 1, "y": 9, "z": 3}
        and warehouse.read(SCORES).count() == 4
    )
    assert list_partition_files(warehouse, "a") == files_before


@pytest.mark.parametrize("label", ["b", ""])
def test_rewrite_can_delete_all_rows_in_partition(warehouse, scores, label):
    warehouse.append(SCORES, scores(("a", "x", 1), (label, "y", 2)))
    rewrite_partitions(warehouse, SCORES, [label], lambda df: df.filter("score < 0"))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(SCORES)) == [
        ("a", "x", 1)
    ]


def test_upsert_recovers_from_crash_after_partition_delete(warehouse, scores):
    def delete_partition_and_crash(table, rows):
        warehouse.empty_partition(table, {"part": "a"})
        raise OSError("lost")

    warehouse.append(SCORES, scores(("a", "x", 1), ("a", "y", 2)))
    overwrite_patch = mock.patch.object(
        warehouse, "overwrite_partitions", delete_partition_and_crash
    )
    with overwrite_patch, pytest.raises(OSError):
        upsert(warehouse, SCORES, scores(("a", "y", 9)), ["name"])
    reopened = reopen_warehouse(warehouse)
    upsert(reopened, SCORES, scores(("a", "y", 9)), ["name"])
    assert collect_sorted_rows(reopened.read(SCORES)) == [("a", "x", 1), ("a", "y", 9)]


@pytest.mark.parametrize("table", [SCORES, UNPARTITIONED_SCORES], ids=str)
def test_failed_replace_preserves_existing_rows(warehouse, scores, table):
    warehouse.replace(table, scores(("a", "x", 1), ("b", "y", 2)))
    failing_df = (
        scores(("a", "z", 0)).repartition(2).withColumn("score", F.expr("1 div score"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(table, failing_df)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(table)) == [
        ("a", "x", 1),
        ("b", "y", 2),
    ]


def test_path_unsafe_partition_values_round_trip_and_safe_values_still_prune(
    warehouse, scores, capsys
):
    unsafe_values = [
        "x" * 300,
        "x" * 300 + "y",
        "__HIVE_DEFAULT_PARTITION__",
        "~1",
        "a\0b",
        "/" * 73,
    ]
    rows = sorted((value, "x", 1) for value in [*unsafe_values, "", "plain", "/" * 72])
    warehouse.append(SCORES, scores(*rows))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(SCORES)) == rows
    assert (
        collect_sorted_rows(read_input(warehouse.spark, warehouse.location, SCORES))
        == rows
    )
    assert list_partition_files(warehouse, "plain")
    warehouse.read(SCORES).filter("part = 'plain'").explain("formatted")
    assert re.search("PartitionFilters: .*plain", capsys.readouterr().out)
    warehouse.replace(SCORES, scores((unsafe_values[1], "y", 2)))
    assert collect_sorted_rows(warehouse.read(SCORES)) == [(unsafe_values[1], "y", 2)]


def test_change_log_upserts_without_rewriting_and_compaction_is_idempotent(
    spark, warehouse, scores, monkeypatch
):
    monkeypatch.setattr(change_logs, "FOLD_EVERY", 3)
    change_log = change_logs.ChangeLog.declare(
        "test", "latest", SCORES.columns, ["part"]
    )
    change_log.upsert(warehouse, scores(("a", "x", 1), ("a", "y", 1), ("b", "x", 1)), 0)
    files_before = set(warehouse.read(change_log.table).inputFiles())
    change_log.upsert(warehouse, scores(("a", "z", 2)), 1)
    assert files_before < set(warehouse.read(change_log.table).inputFiles())
    change_log.upsert(warehouse, scores(), 2)
    for _ in range(2):
        change_log.upsert(warehouse, scores(("b", "x", 4), ("c", "x", 4)), 3)
    expected = [("a", "z", 2), ("b", "x", 4), ("c", "x", 4)]
    change_log.create_view(warehouse)
    assert collect_sorted_rows(change_log.current(warehouse)) == expected
    assert (
        collect_sorted_rows(
            spark.table(f"{warehouse.prefix}test.latest").drop("batch_id")
        )
        == expected
    )
    assert collect_sorted_rows(
        change_log.before(warehouse, 3, scores(("b", "", 0)))
    ) == [("b", "x", 1)]
    assert warehouse.read(change_log.table).count() == 4


def test_loop_state_retains_only_latest_iteration(spark):
    state = storage.LoopState()
    first_df = state.store(spark.range(3))
    files = first_df.inputFiles()
    assert state.store(first_df.filter("id > 0")).count() == 2
    assert files and not any(storage.exists(spark, file) for file in files)


def test_scratch_path_uses_configured_shared_folder():
    mock_spark = mock.Mock()
    mock_spark.conf = {storage.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    assert storage.scratch_path(mock_spark, "x").startswith(
        "hdfs:///shared/courtmart/x-"
    )


def test_temporary_scratch_removes_only_files_created_in_context(spark):
    existing_df = storage.write_scratch_table(spark.range(3))
    with storage.temporary_scratch(spark):
        temp_files = storage.write_scratch_table(spark.range(3)).inputFiles()
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)
    assert existing_df.count() == 3


def test_shared_folder_is_required_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(mock_spark)
