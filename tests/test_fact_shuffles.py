"""Tests for shuffles, skew and compression when loading stat lines. Edge-case values are synthetic."""

import re

from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.operators.scans import MAX_GROUP_ROWS_SETTING, detect_skewed_keys
from courtmart.plans.silver import fact, stat_lines
from courtmart.sources.inputs import read_input
from tests.support import (
    EDGE_CASE_NUMBERS,
    collect_sorted_rows,
    sample_dir,
    make_table_df,
)

TEXTS = [
    *EDGE_CASE_NUMBERS,
    "E",
    "A",
    "F",
    "1A2",
    "5",
    "05",
    "50",
    "5.0",
    "05.0",
    "0.5",
    ".5",
    "0.50",
]


def test_unskewed_stat_lines_are_shuffled_twice_and_dimensions_once(
    spark, configure, capsys
):
    warehouse = fact.build_star_schema(
        spark, sample_dir("sf0.001"), *fact.FACT_JOB.reads
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    stats_df, teams_df, seasons_df, *large_dim_dfs = map(
        warehouse.read, fact.FACT_JOB.reads
    )
    fact.fact_rows(
        stats_df, F.broadcast(teams_df), F.broadcast(seasons_df), *large_dim_dfs
    ).explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 4
    )


def test_skew_handling_does_not_change_fact_rows(spark, configure, rough_dir):
    warehouse = fact.build_star_schema(spark, rough_dir, *fact.FACT_JOB.reads)
    input_dfs = list(map(warehouse.read, fact.FACT_JOB.reads))
    expected = collect_sorted_rows(fact.fact_rows(*input_dfs))
    configure({MAX_GROUP_ROWS_SETTING: 2})
    assert collect_sorted_rows(fact.fact_rows(*input_dfs)) == expected


def test_detects_skewed_key_in_any_input_table(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 100})
    uniform_df = spark.range(10_000)
    skewed_df = spark.range(500).select(F.lit(7).cast("long").alias("id"))
    assert detect_skewed_keys([uniform_df, uniform_df], ["id"]) is None
    skewed_keys = collect_sorted_rows(
        uniform_df.filter(detect_skewed_keys([uniform_df, skewed_df], ["id"]))
    )
    assert (7,) in skewed_keys and len(skewed_keys) < 20


def test_cell_compression_preserves_distinct_rows_and_parsed_values(spark):
    defaults = dict.fromkeys(stat_lines.COUNT_COLUMNS, "7") | dict.fromkeys(
        stat_lines.RATE_COLUMNS, "12.3"
    )
    records = [
        defaults | {column: text}
        for column in ("rk", "td3", "mins", "tov")
        for text in TEXTS
    ]
    records += [
        defaults | {"pts": f"{tenths / 10:.1f}"}
        for tenths in (*range(1000), 9_999_999_999)
    ]
    packed_df = stat_lines.pack_cells(
        make_table_df(spark, schemas.PLAYER_STATS, [*records, {}])
    )
    compressed_df = stat_lines.compress_cells(packed_df.repartition(2))
    assert (
        compressed_df.select("digits", "counts", "rates").distinct().count()
        == len(records) + 1
    )
    assert compressed_df.filter("rates IS NULL AND length(digits) < 45").count() > 1000
    assert collect_sorted_rows(
        stat_lines.parse_compressed_cells(compressed_df)
    ) == collect_sorted_rows(stat_lines.parse_cells(packed_df))


def test_copy_in_runs_only_single_stage_jobs(spark, warehouse, rough_dir):
    tracker = spark.sparkContext.statusTracker()
    table = schemas.PLAYER_STATS
    previous_job_ids = set(tracker.getJobIdsForGroup())
    warehouse.copy_in(rough_dir, table)
    new_job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    assert {len(tracker.getJobInfo(job_id).stageIds) for job_id in new_job_ids} == {1}
    assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
        read_input(spark, rough_dir, table)
    )
