"""Test query plan and file layout properties that affect scalability but not results."""

import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.analysis.injuries import absences
from courtmart.analysis.salaries import history
from courtmart.operators.joins import lookup_join
from courtmart.operators.ordered import add_dense_key, forward_fill
from courtmart.plans.application import logs
from courtmart.plans.crawl import deliveries
from courtmart.plans.silver import dimensions, fact, lookups
from courtmart.sources import sites
from courtmart.sources.inputs import read_input
from courtmart.sources.pages import parse_pages
from courtmart.sources.tables import Table
from tests.support import sample_dir

DATA_DIR = sample_dir("sf0.001")
# Lower the thresholds so Spark plans small tables as it would large ones.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.shuffle.partitions": 32,
}
ROW_COUNT = 400_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which half of the rows share one key."""
    configure(SMALL_CLUSTER_CONF)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=8).withColumn("key", key)


def max_partition_share(df):
    """Return the row count of the largest output partition as a fraction of ROW_COUNT."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / ROW_COUNT


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(skewed):
    totals = skewed.groupBy("key").count()
    assert max_partition_share(skewed.join(totals, "key", "left")) >= 0.5
    assert max_partition_share(lookup_join(skewed, totals, ["key"], "left")) < 0.1


def test_forward_fill_distributes_skewed_group_across_tasks(skewed):
    sparse_df = skewed.withColumn(
        "value", F.when(F.col("id") % 100_000 == 0, F.col("id"))
    )
    filled = forward_fill(sparse_df, "value", ["key"], ["id"])
    assert max_partition_share(filled) < 0.1
    assert (
        filled.filter("key = 0 AND value = id - id % 100000").count() == ROW_COUNT / 2
    )


def test_ordered_operators_recover_from_lost_shuffle_output_and_cached_blocks(
    spark, skewed
):
    sparse_df = skewed.withColumn("value", F.when(F.col("id") == 0, 7))
    result = add_dense_key(
        forward_fill(sparse_df, "value", ["key"], ["id"]), ["id"], "number"
    )

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)

    assert (
        result.filter("number = id + 1 AND (key <> 0 OR value = 7)").count()
        == ROW_COUNT
    )


def test_write_splits_skewed_partition_and_keeps_typical_partition_in_one_file(
    warehouse, skewed
):
    table = Table("test", "parts", {"id": "bigint", "part": "bigint"}, ("part",))
    warehouse.append(table, skewed.withColumn("part", F.col("key") % 80))
    file_counts = Counter(
        file.split("/")[-2] for file in warehouse.read(table).inputFiles()
    )
    assert file_counts["part=0"] >= 4
    assert statistics.median(file_counts.values()) == 1


def test_range_conditions_become_equi_joins_without_python_udfs(
    spark, configure, plan_of
):
    warehouse = fact.build_star_schema(spark, DATA_DIR, *fact.FACT_JOB.reads)
    configure(SMALL_CLUSTER_CONF)
    for result in (
        fact.fact_rows(*map(warehouse.read, fact.FACT_JOB.reads)),
        absences.salary_lost_to_injury(spark, DATA_DIR),
    ):
        assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan_of(result))


def test_fact_plan_scans_stats_once_without_range_partitioning(
    spark, configure, plan_of
):
    warehouse = fact.build_star_schema(spark, DATA_DIR, *fact.FACT_JOB.reads)
    configure(SMALL_CLUSTER_CONF)
    stats, teams, seasons, *large_dfs = map(warehouse.read, fact.FACT_JOB.reads)
    plan = plan_of(
        fact.fact_rows(stats, F.broadcast(teams), F.broadcast(seasons), *large_dfs)
    )
    assert plan.count("player_stats.parquet") == 1
    assert "rangepartitioning" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 11


def test_fetched_pages_parses_envelopes_once(spark, plan_of):
    assert plan_of(deliveries.fetched_pages(spark, DATA_DIR)).count("from_json(") == 1


def test_partitions_get_one_file_each_without_adaptive_execution(
    warehouse, skewed, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    table = Table("test", "parts", {"id": "bigint", "part": "bigint"}, ("part",))
    warehouse.append(table, skewed.withColumn("part", F.col("id") % 24))
    assert len(warehouse.read(table).inputFiles()) == 24


def test_salary_dimension_uses_one_shuffle_for_typical_histories(spark, plan_of):
    versions = dimensions.salary_dimension(
        read_input(spark, DATA_DIR, schemas.SALARIES)
    )
    assert plan_of(versions).count("hashpartitioning") == 1


def test_parse_pages_pushes_down_site_filter_and_parses_once(spark, plan_of):
    plan = plan_of(
        parse_pages(read_input(spark, DATA_DIR, schemas.PAGE_FETCHES), sites.LAYOUTS)
    )
    assert re.search(r"PushedFilters: .*In\(site", plan)
    assert plan.count("from_json(") == plan.count("read_markup(") == 1


def test_scans_use_pruning_and_predicate_pushdown(spark, plan_of):
    logs_plan = plan_of(logs.logs_level_scan(spark, DATA_DIR))
    assert re.search("PartitionFilters: .*log_level.*info", logs_plan)
    assert "ReadSchema: struct<message:string>" in logs_plan
    assert "EqualTo(player," in plan_of(lookups.player_salary_lookup(spark, DATA_DIR))
    assert "rk:" not in plan_of(history.season_salaries(spark, DATA_DIR))


def test_dossiers_scan_fact_table_once_for_scalar_keys_and_once_per_key_array(
    spark, plan_of
):
    plan = plan_of(lookups.player_dossiers(spark, DATA_DIR))
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet .*fact_stats", plan, re.MULTILINE)) == 3
    )
