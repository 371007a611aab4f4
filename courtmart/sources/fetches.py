"""Parse response envelopes and deduplicate retries in the crawler's fetch log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ("site", "crawl_date", "url")

ENVELOPE_SCHEMA = "envelope struct<status: string, solution: struct<response: variant>>"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    # By default, a string longer than 20 million characters is treated as corrupt.
    "maxStringLen": str(2**31 - 1),
}


def unwrap_envelope(fetches_df: DataFrame) -> DataFrame:
    """Replace ``envelope`` with the ``html`` it contains, or null if the fetch failed.

    A fetch succeeded if its envelope is valid JSON, the status is not ``error`` and
    ``solution.response`` is a string.
    """
    # The JSON parser stops after the first value; a sentinel field detects trailing garbage.
    wrapped = F.concat(
        F.lit('{"envelope":'), F.col("envelope"), F.lit(',"complete":true}')
    )
    schema = f"{ENVELOPE_SCHEMA}, complete boolean, corrupt string"
    parsed = F.col("_parsed")
    response = parsed["envelope"]["solution"]["response"]
    succeeded = (
        parsed["complete"]
        & parsed["corrupt"].isNull()
        & ~parsed["envelope"]["status"].eqNullSafe("error")
        & (F.schema_of_variant(response) == "STRING")
    )
    # The explode blocks predicate pushdown, which would make later filters re-parse the JSON.
    return (
        fetches_df.withColumn(
            "_parsed", F.explode(F.array(F.from_json(wrapped, schema, JSON_OPTIONS)))
        )
        .withColumn("html", F.when(succeeded, response.cast("string")))
        .drop("envelope", "_parsed")
    )


def get_fetch_outcomes(fetches_df: DataFrame) -> DataFrame:
    """Return each fetch's metadata and a ``failed`` flag, without the page content."""
    failed = F.col("html").isNull().alias("failed")
    return unwrap_envelope(fetches_df).select(
        *PAGE_KEY, "page_id", "fetched_at", failed
    )


def get_successful_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the successful fetches with their ``html``."""
    return unwrap_envelope(fetches_df).filter(F.col("html").isNotNull())


def earliest_per_url(successful_df: DataFrame) -> DataFrame:
    """Deduplicate to the earliest fetch per URL and crawl, breaking ties by lowest ``page_id``.

    Each task emits one fetch per URL before the shuffle, so heavily retried URLs do not cause skew.
    """
    window = Window.partitionBy(*PAGE_KEY).orderBy("fetched_at", "page_id")
    ranked_df = successful_df.withColumn("_attempt", F.row_number().over(window))
    return ranked_df.filter(F.col("_attempt") == 1).drop("_attempt")
