"""Test that shards are balanced, have contiguous slots and co-locate related documents."""

import zlib
from collections import Counter, defaultdict

from courtmart.llm.sharding import shard_documents, shard_manifest, write_shards
from tests.llm.support import EDGE_CASE_ROWS, NO_BROADCAST_CONF, documents, prose
from tests.support import collect_sorted_rows, sample_dir


def assert_shards_balanced(rows, n_shards):
    sizes = [len((row.text or "").encode()) + 1 for row in rows]
    shard_bytes = Counter()
    shard_slots = defaultdict(list)
    for row, size in zip(rows, sizes):
        shard_bytes[row.shard] += size
        shard_slots[row.shard].append(row.slot)
    assert set(shard_bytes) <= set(range(n_shards))
    assert all(
        abs(shard_bytes[shard] - sum(sizes) / n_shards) <= 2 * max(sizes)
        for shard in range(n_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )


def test_propagation_colocates_clusters_and_keeps_shards_balanced(spark):
    texts = [f"{prose(n // 5)}\n{prose(1000 + n, 20)}" for n in range(600)]
    docs = documents(spark, enumerate(texts + texts[:40]))

    def count_cluster_splits(rows):
        return len({(row.doc_id % 600 // 5, row.shard) for row in rows}) - 120

    hashed, propagated = (shard_documents(docs, 4, passes=n).collect() for n in (0, 8))
    assert_shards_balanced(propagated, 4)
    assert count_cluster_splits(propagated) < 0.3 * count_cluster_splits(hashed)
    assert len({(row.text, row.shard) for row in propagated}) == len(texts)


def test_oversized_group_is_split_deterministically(spark, configure):
    docs = documents(spark, [(n, prose(n if n % 3 else 0)) for n in range(600)])
    first_run = shard_documents(docs, passes=1)
    assert_shards_balanced(first_run.collect(), 8)
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    assert collect_sorted_rows(
        shard_documents(docs.repartition(5), passes=1)
    ) == collect_sorted_rows(first_run)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    sharded = shard_documents(docs, passes=1)
    assert sharded.columns == docs.columns
    write_shards(sharded, str(tmp_path / "shards"))
    reloaded = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(reloaded.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    assert_shards_balanced(reloaded.collect(), 8)


def test_empty_input(spark):
    assert shard_documents(documents(spark, []), passes=1).isEmpty()


def test_manifest_describes_every_document(spark):
    data_dir = sample_dir("sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = docs.join(shard_manifest(spark, data_dir), "doc_id").collect()
    assert len(rows) == 1000
    assert_shards_balanced(rows, 8)
    for row in rows:
        text = row.text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
        )
