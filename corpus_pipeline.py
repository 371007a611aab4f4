"""Build a sharded training mix from raw documents.

Each stage receives the previous stage's output as ``docs`` and reads any other tables from the
input directory ``sf_dir``. Stage output is written to Parquet and read back, so losing an executor
never triggers recomputation of an earlier stage.

Every stage processes full texts, preserves all columns of ``docs``, accepts nulls in any column,
breaks ties deterministically, and returns empty output for empty input. Null and blank texts are
dropped by the quality and mixing stages and pass through the others.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtmart.llm import decontamination, mixing, near_duplicates, quality, sharding
from courtmart.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from courtmart.session import build_session
from courtmart.sources.inputs import read_input
from courtmart.storage import scratch_path, temporary_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled high quality, using importance resampling."""
    return quality.drop_low_quality(docs, read_input(spark, sf_dir, LABELS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_input(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document sampled twice produces two rows."""
    weights = mixing.compute_quality_weights(read_input(spark, sf_dir, LABELS))
    return mixing.apply_mix(docs, mixing.plan_mix(docs, quality=weights))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` across eight shards balanced by byte size."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in an input directory."""
    docs = read_input(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        stage_path = scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder or URI of the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        sharding.write_shards(run(spark, args.input), args.output)


if __name__ == "__main__":
    main()
