"""Run one corpus job on an input folder."""

import argparse
from collections.abc import Sequence

from courtmart.llm.decontamination import benchmark_overlaps
from courtmart.llm.extraction.main_text import page_main_texts
from courtmart.llm.language import document_languages
from courtmart.llm.licences import licence_report
from courtmart.llm.mixing import source_mix
from courtmart.llm.near_duplicates import near_duplicate_classes
from courtmart.llm.quality import quality_verdicts
from courtmart.llm.sharding import shard_manifest
from courtmart.llm.suffix_tree import language_model_scores
from courtmart.llm.vector_search import embedding_neighbours
from courtmart.session import build_session
from courtmart.storage import temporary_scratch

JOBS = {
    job.__name__: job
    for job in (
        page_main_texts,
        document_languages,
        licence_report,
        language_model_scores,
        quality_verdicts,
        near_duplicate_classes,
        benchmark_overlaps,
        embedding_neighbours,
        source_mix,
        shard_manifest,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="courtmart.llm",
        description=__doc__,
        epilog="\n".join(f"{name:24}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input", required=True, help="folder or URI of the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        JOBS[options.job](spark, options.input).write.parquet(options.output)
