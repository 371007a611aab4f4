"""Parsers that convert scraped text to typed values.

Each accepts one format and returns null for anything else, with ANSI mode on or off, so a
malformed value never fails a job. A plain cast would also accept ``1e3``, ``NaN`` or ``+5``.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *-?[0-9]{1,9} *\z"
NUMBER_PATTERN = r"\A *-?[0-9]{1,9}(?:\.[0-9]{1,6})? *\z"
AMOUNT_PATTERN = r"\A *-?[0-9]{1,10}(?:\.[0-9]{1,6})? *\z"
LONG_DATE_PATTERN = r"\A[0-9]{1,2} [A-Za-z]{3,9} (?!0000)[0-9]{4}\z"
LONG_DATE_FORMAT = "d MMMM yyyy"
DASHED_DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"
DASHED_DATE_FORMAT = "dd-MM-yyyy"
TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"

MONEY_TYPE = "decimal(10,0)"


def read_whole_number(text: Column) -> Column:
    """Parse text such as ``" 82"`` as an int."""
    return F.when(text.rlike(INTEGER_PATTERN), text).cast("int")


def read_number(text: Column) -> Column:
    """Parse text such as ``"-7.5"`` as a double."""
    return F.when(text.rlike(NUMBER_PATTERN), text).cast("double")


def read_money(text: Column) -> Column:
    """Parse an amount such as ``"$1,250,000.50"``, rounding half up to whole currency units."""
    amount = F.replace(F.replace(text, F.lit("$")), F.lit(","))
    return F.when(amount.rlike(AMOUNT_PATTERN), amount).try_cast(MONEY_TYPE)


def read_long_date(text: Column) -> Column:
    """Parse a date such as ``"5 March 2022"``; the month name is case-insensitive."""
    return F.try_to_date(F.when(text.rlike(LONG_DATE_PATTERN), text), LONG_DATE_FORMAT)


def read_dashed_date(text: Column) -> Column:
    """Parse a day-first date such as ``"05-03-2022"``."""
    return F.try_to_date(
        F.when(text.rlike(DASHED_DATE_PATTERN), text), DASHED_DATE_FORMAT
    )


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return F.when(text != "", text)


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL function ``long_date(text)``. Spark inlines it, so no Python worker runs."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION long_date(text STRING) RETURNS DATE
        RETURN try_to_date(IF(text RLIKE r'{LONG_DATE_PATTERN}', text, NULL), '{LONG_DATE_FORMAT}')
        """)
