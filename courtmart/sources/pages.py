"""Parse fetched pages into records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.sources.fetches import earliest_per_url, get_successful_fetches
from courtmart.sources.inputs import spread
from courtmart.sources.markup import table_parts
from courtmart.sources.sites import Layout


def parse_pages(fetches_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse the given sites' pages into one row per URL and crawl.

    In addition to the fetch columns, each row has the page's ``header``, an ``accepted`` flag and
    two arrays of ``(row_idx, cells)``: the ``records`` to load and the ``misfits``, which have the
    wrong number of cells. Both are empty for a rejected page. Pages are parsed before retries are
    deduplicated, so that shuffle moves cell text rather than HTML.
    """

    def dispatch_by_site(build_expr: Callable[[Layout], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("site") == layout.site, build_expr(layout))
                for layout in layouts
            )
        )

    def matches_header_size(record: Column) -> Column:
        return F.size(record["cells"]) == F.size("header")

    def is_data_row(record: Column) -> Column:
        return matches_header_size(record) & ~dispatch_by_site(
            lambda layout: layout.repeats_header(record["cells"])
        )

    site_fetches_df = fetches_df.filter(
        F.col("site").isin([layout.site for layout in layouts])
    )
    parsed_df = (
        get_successful_fetches(spread(site_fetches_df))
        .withColumn("_page", table_parts(F.col("html")))
        .withColumn(
            "header", dispatch_by_site(lambda layout: layout.header(F.col("_page")))
        )
        .withColumn(
            "_cells", dispatch_by_site(lambda layout: layout.records(F.col("_page")))
        )
        .drop("html", "_page")
    )
    indexed_records = F.transform(
        F.coalesce(F.when(F.col("accepted"), F.col("_cells")), F.array()),
        lambda cells, index: F.struct(index.alias("row_idx"), cells.alias("cells")),
    )
    return (
        earliest_per_url(parsed_df)
        .withColumn(
            "accepted", dispatch_by_site(lambda layout: layout.accepts(F.col("header")))
        )
        .withColumn("records", F.filter(indexed_records, is_data_row))
        .withColumn(
            "misfits",
            F.filter(indexed_records, lambda record: ~matches_header_size(record)),
        )
        .drop("_cells")
    )


def site_pages(fetches_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one site's pages with their ``records`` and target partition values."""
    partition_cols = [
        parse_value(F.col("menu_text")).alias(name)
        for name, parse_value in layout.labels.items()
    ]
    pages_df = parse_pages(fetches_df, [layout])
    return pages_df.select(
        "site", "crawl_date", "url", "fetched_at", "page_id", "records", *partition_cols
    )


def extract_page_rows(pages_df: DataFrame, layout: Layout) -> DataFrame:
    """Explode the records from ``site_pages`` into rows of the site's table plus ``crawl_date``."""
    partition_cols = list(layout.labels)
    fields = [
        layout.stored(F.get("cells", i)).alias(name)
        for i, name in enumerate(layout.fields)
    ]
    records_df = pages_df.select(
        "page_id", "crawl_date", *partition_cols, F.inline("records")
    )
    return records_df.select(
        "page_id", "row_idx", *fields, *partition_cols, "crawl_date"
    )
