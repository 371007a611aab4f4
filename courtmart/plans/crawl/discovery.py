"""URL discovery from landing pages and pagination controls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.functions.seasons import batch_label
from courtmart.functions.values import read_whole_number, trim_white_space
from courtmart.sources.fetches import earliest_per_url, get_successful_fetches
from courtmart.sources.inputs import read_input, spread
from courtmart.sources.markup import find_elements
from courtmart.storage import write_scratch_table

# The warehouse covers seasons from this year on.
FIRST_YEAR = 2000
# A stats menu value is the end year and a phase code; pager text has the form "1 of 3".
PERIOD_VALUE_PATTERN = r"\A([0-9]{4})\|([0-9])\z"
PERIOD_PATH_TEMPLATE = "/_/season/$1/seasontype/$2"
PAGER_TEXT_PATTERN = r"\A[0-9]{1,4} of [0-9]{1,4}\z"


def extract_season_urls(index_pages: DataFrame) -> DataFrame:
    """Extract URLs from the season menus of the award and salary sites."""
    options = _extract_menu_options(index_pages, "awards", "salaries").select(
        "page_id",
        "option_idx",
        "site",
        F.regexp_replace("value", r"\A//www\.", "https://").alias("target_url"),
        F.col("text").alias("menu_text"),
    )
    target = F.col("target_url")
    is_award_season = target.contains("_/year") & _is_covered_year(F.col("menu_text"))
    return options.filter(
        (target != "#") & ((F.col("site") != "awards") | is_award_season)
    )


def extract_stat_periods(index_pages: DataFrame) -> DataFrame:
    """Extract URLs and batch labels from the statistics site's period menus."""
    is_filter = F.map_contains_key("attributes", "data-param-value")
    path = F.regexp_replace("value", PERIOD_VALUE_PATTERN, PERIOD_PATH_TEMPLATE)
    return (
        _extract_menu_options(index_pages, "stats")
        .filter(is_filter & F.col("value").rlike(PERIOD_VALUE_PATTERN))
        .select(
            "page_id",
            "option_idx",
            F.concat("url", path).alias("target_url"),
            batch_label(F.col("text")).alias("batch_label"),
        )
    )


def extract_injury_links(index_pages: DataFrame) -> DataFrame:
    """Extract one link per injury type from the table cells of the injury site's landing pages."""
    href = F.col("href")
    origin = F.substring_index("url", "/", 3)
    target = F.when(href.startswith("/"), F.concat(origin, href)).otherwise(href)
    return (
        _with_links(index_pages, "injuries", inside="td")
        .select("page_id", "url", F.posexplode("links").alias("link_idx", "link"))
        .select("page_id", "url", "link_idx", "link.*")
        .select(
            "page_id",
            "link_idx",
            target.alias("target_url"),
            F.col("text").alias("menu_text"),
        )
    )


def extract_payroll_links(index_pages: DataFrame) -> DataFrame:
    """Extract the older salary site's distinct season links, numbered newest first per page."""

    def to_entry(link: Column) -> Column:
        menu_text = trim_white_space(link["text"])
        return F.struct(link["href"].alias("target_url"), menu_text.alias("menu_text"))

    def is_season(link: Column) -> Column:
        return _is_covered_year(F.substring_index(link["menu_text"], "/", 1))

    def compare_seasons(left: Column, right: Column) -> Column:
        return (
            F.when(left["menu_text"] > right["menu_text"], -1)
            .when(left["menu_text"] < right["menu_text"], 1)
            .when(left["target_url"] < right["target_url"], -1)
            .otherwise((left["target_url"] > right["target_url"]).cast("int"))
        )

    def is_first_occurrence(link: Column, index: Column) -> Column:
        return ~link.eqNullSafe(F.get("sorted", index - 1))

    # Deduplicate after sorting, because array_distinct would compare all pairs of links.
    seasons = F.array_sort(
        F.filter(F.transform("links", to_entry), is_season), compare_seasons
    )
    return (
        _with_links(index_pages, "payroll", inside="li.all")
        .withColumn("sorted", seasons)
        .select(
            "page_id",
            F.posexplode(F.filter("sorted", is_first_occurrence)).alias(
                "place", "link"
            ),
        )
        .select("page_id", (F.col("place") + 1).alias("fetch_order"), "link.*")
    )


def extract_salary_page_urls(fetches: DataFrame) -> DataFrame:
    """Generate the remaining page URLs of each salary list from the pager on its first page."""
    url = F.col("url")
    first_pages = fetches.filter(
        (F.col("site") == "salaries") & ~url.contains("/page/")
    )
    pagers = find_elements(F.col("html"), ".page-numbers")
    candidates = (
        get_successful_fetches(spread(first_pages))
        .withColumn("pager", trim_white_space(F.get(pagers, 0)["text"]))
        .drop("html")
    )
    pages = write_scratch_table(earliest_per_url(candidates))
    pager = F.when(F.col("pager").rlike(PAGER_TEXT_PATTERN), F.col("pager"))
    current_page, total_pages = (
        F.substring_index(pager, " ", n).cast("int") for n in (1, -1)
    )
    page_numbers = F.when(
        total_pages > current_page, F.sequence(current_page + 1, total_pages)
    )
    # The current season's URL has no path parameters yet, so it also needs the "/_" prefix.
    page_path = F.when(url.endswith("salaries"), "/_/page/").otherwise("/page/")
    return pages.withColumn("page_number", F.explode(page_numbers)).select(
        "page_id",
        "page_number",
        "crawl_date",
        "menu_text",
        F.concat(url, page_path, F.col("page_number").cast("string")).alias(
            "target_url"
        ),
    )


def discover_season_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover award and salary URLs from the landing pages in ``data_dir``."""
    return extract_season_urls(read_input(spark, data_dir, schemas.INDEX_PAGES))


def discover_stat_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover statistics URLs from the landing pages in ``data_dir``."""
    return extract_stat_periods(read_input(spark, data_dir, schemas.INDEX_PAGES))


def discover_injury_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover injury URLs from the landing pages in ``data_dir``."""
    return extract_injury_links(read_input(spark, data_dir, schemas.INDEX_PAGES))


def discover_payroll_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the older salary site's URLs from the landing pages in ``data_dir``."""
    return extract_payroll_links(read_input(spark, data_dir, schemas.INDEX_PAGES))


def salary_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the remaining salary page URLs from the fetched first pages in ``data_dir``."""
    return extract_salary_page_urls(read_input(spark, data_dir, schemas.PAGE_FETCHES))


def _extract_menu_options(index_pages: DataFrame, *sites: str) -> DataFrame:
    """Return one row per menu option, removing any escaped quotes from its value."""
    options = find_elements(F.col("html"), "option")
    return (
        index_pages.filter(F.col("site").isin(*sites))
        .select(
            "page_id",
            "site",
            "url",
            F.posexplode(options).alias("option_idx", "option"),
        )
        .select("page_id", "site", "url", "option_idx", "option.*")
        .withColumn("value", F.replace(F.col("attributes")["value"], F.lit('\\"')))
    )


def _with_links(index_pages: DataFrame, site: str, inside: str) -> DataFrame:
    """Return a site's landing pages with a ``links`` array of ``(href, text)`` structs."""

    def to_link(anchor: Column) -> Column:
        return F.struct(
            anchor["attributes"]["href"].alias("href"), anchor["text"].alias("text")
        )

    links = F.filter(
        F.transform("anchors", to_link), lambda link: link["href"].isNotNull()
    )
    return (
        index_pages.filter(F.col("site") == site)
        .withColumn("anchors", find_elements(F.col("html"), "a", inside))
        .select("page_id", "url", links.alias("links"))
    )


def _is_covered_year(text: Column) -> Column:
    return read_whole_number(text) >= FIRST_YEAR
