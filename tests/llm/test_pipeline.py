"""Test the corpus pipeline per stage, end to end and through the CLI."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from courtmart import storage
from courtmart.llm.cli import main
from courtmart.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import documents, prose
from tests.support import frame, collect_sorted_rows, sample_dir


@pytest.fixture
def corpus(spark, tmp_path):
    """Write a single-source corpus of 40 clean documents, plus bad ones (ids 100+) to be dropped."""
    bad_texts = [
        prose(1),
        f"{prose(2)} more",
        f"{prose(50)} {prose(99, 20)}",
        "%%% | " * 90,
        None,
    ]
    rows = [*((n, prose(n)) for n in range(40)), *enumerate(bad_texts, 100)]
    for table, df in {
        DOCUMENTS: documents(spark, rows),
        LABELS: frame(
            spark, LABELS.schema, [*((n, 1, 0) for n in range(0, 40, 2)), (103, 0, 0)]
        ),
        BENCHMARK: frame(spark, BENCHMARK.schema, [(1, prose(99, 20))]),
    }.items():
        df.write.parquet(str(tmp_path / f"{table.name}.parquet"))
    return str(tmp_path)


def test_applies_all_stages_and_result_survives_executor_loss(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert result.columns == [*DOCUMENTS.columns, "shard", "slot"]
    copies = Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))
    assert set(copies) == set(range(40)) and Counter(copies.values()) == {1: 20, 2: 20}
    assert len(set(collect_sorted_rows(result, "shard", "slot"))) == 60


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.decontaminate, corpus_pipeline.mix_sources]
)
def test_native_stages_avoid_python_udfs_and_cross_joins(
    spark, corpus, monkeypatch, capsys, stage
):
    original_store = storage._stored

    def explain_and_store(session, df, path):
        df.explain()
        return original_store(session, df, path)

    monkeypatch.setattr(storage, "_stored", explain_and_store)
    stage(spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input_writes_no_shards(spark, corpus):
    documents(spark, []).write.parquet(f"{corpus}/documents.parquet", "overwrite")
    corpus_pipeline.main(["--input", corpus, "--output", f"{corpus}/shards"])
    assert storage.list_names(spark, f"{corpus}/shards") == ["_SUCCESS"]


def test_cli_runs_job(spark, tmp_path):
    output = str(tmp_path / "verdicts")
    main(["quality_verdicts", "--input", sample_dir("sf0.001"), "--output", output])
    assert 150 < spark.read.parquet(output).where("keep").count() < 200
