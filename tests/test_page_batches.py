"""Test that Arrow batches sent to Python stay within a few MB, using padded synthetic pages."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.plans.bronze import audit, page_loads
from courtmart.plans.jobs import run_jobs
from courtmart.session import SMALL_ARROW_BATCHES
from courtmart.sources import pages, sites
from courtmart.sources.markup import table_parts
from tests.support import make_fetch, collect_sorted_rows, salary_page, make_table_df

PAGE_COUNT = 24


@pytest.fixture
def long_pages(spark, configure, monkeypatch):
    """Put 12 MB of pages in one task, unset the session's batch limits and fail batches over 6 MB."""

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 6_000_000:
            raise MemoryError(f"A batch has {batch.nbytes} bytes.")
        return batch

    configure(SMALL_ARROW_BATCHES)
    for name in SMALL_ARROW_BATCHES:
        spark.conf.unset(name)
    size_check_udf = F.arrow_udf(check_batch_size, "string")
    monkeypatch.setattr(
        pages, "table_parts", lambda html: table_parts(size_check_udf(html))
    )
    monkeypatch.setattr(pages, "spread", lambda df: df.repartition(1))
    html = f"<!--{'x' * 500_000}-->{salary_page('Ari')}"
    attempts = [
        make_fetch(fetch_id, "salaries", html) for fetch_id in range(PAGE_COUNT)
    ]
    return make_table_df(spark, schemas.PAGE_FETCHES, attempts).localCheckpoint()


def test_concurrent_jobs_use_small_batches_and_restore_config(
    spark, warehouse, long_pages
):
    warehouse.mount_rows(schemas.PAGE_FETCHES, long_pages)
    run_jobs(
        warehouse,
        [page_loads.AWARDS_LOAD, page_loads.SALARIES_LOAD, audit.QUARANTINE_JOB],
    )
    assert warehouse.read(schemas.SALARIES).count() == PAGE_COUNT
    assert all(spark.conf.get(name, None) is None for name in SMALL_ARROW_BATCHES)


def test_standalone_load_uses_small_batches(warehouse, long_pages):
    page_loads.load_crawls(warehouse, schemas.SALARIES, long_pages, sites.SALARIES)
    assert warehouse.read(schemas.SALARIES).count() == PAGE_COUNT
    assert (
        page_loads.get_latest_crawl_rows(long_pages, sites.SALARIES).count()
        == PAGE_COUNT
    )


def test_audit_and_page_reports_use_small_batches(warehouse, long_pages):
    audit.LOAD_AUDIT_JOB.run(warehouse.mount_rows(schemas.PAGE_FETCHES, long_pages))
    assert collect_sorted_rows(
        warehouse.read(audit.LOAD_AUDIT), "page_count", "row_count"
    ) == [(PAGE_COUNT, PAGE_COUNT)]
    assert collect_sorted_rows(audit.header_variants(long_pages), "page_count") == [
        (PAGE_COUNT,)
    ]
    assert audit.find_overwritten_pages(long_pages).isEmpty()
