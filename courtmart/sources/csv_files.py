"""Readers for manually maintained CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.storage import scratch_path

# Matches a quoted field (captured to preserve it) or the carriage return of a CRLF line ending.
QUOTED_FIELD_OR_CR_PATTERN = r'((?<![^,\n])"(?:[^"]++|"")*+")|\r(?=\n)'


def read_csv(
    spark: SparkSession, path: str, fields: Mapping[str, str], sep: str = ","
) -> DataFrame:
    """Read UTF-8 CSV files with a header row, keeping every value as an untrimmed string.

    ``fields`` maps header names to column names. Empty and missing fields are null, and blank
    lines are skipped.
    """
    raw_df = spark.read.csv(path, header=True, sep=sep, escape='"', multiLine=True)
    values = F.array("*")
    is_blank = F.get(values, 0).rlike(r"\A\s+\z") & (
        F.size(F.array_compact(values)) == 1
    )
    columns = [
        (
            F.col(f"`{field}`")
            if field in raw_df.columns
            else F.lit(None).cast("string")
        ).alias(name)
        for field, name in fields.items()
    ]
    return raw_df.filter(~is_blank.eqNullSafe(True)).select(columns)


def read_delivered_csv(
    csv_files: DataFrame, file_name: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file delivered as a ``(file_name, csv_text)`` table row."""
    spark = csv_files.sparkSession
    file_df = csv_files.filter(F.col("file_name") == file_name)
    if file_df.isEmpty():
        raise FileNotFoundError(f"No file named {file_name} was delivered.")
    path = scratch_path(spark, "csv")
    # Normalize line endings: the CSV reader expects one style, but hand-edited files mix them.
    file_df.select(
        F.regexp_replace("csv_text", QUOTED_FIELD_OR_CR_PATTERN, "$1")
    ).write.text(path)
    return read_csv(spark, path, fields)
