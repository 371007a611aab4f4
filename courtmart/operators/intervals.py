"""Operators on intervals of days, seasons or minutes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    aggregates: Sequence[Column] = (),
    max_gap: Column | int = 0,
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most ``max_gap`` apart.

    Returns ``by``, ``start``, ``end`` and the ``aggregates`` over the merged rows. Each group is
    sorted in a single task, so pre-aggregate the input to one row per group and calendar unit. This
    bounds group size by the calendar rather than by data volume.
    """
    window = Window.partitionBy(*by).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", F.col(start) > previous_max_end + max_gap)
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*by, "_span")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_span")
    )


def overlap_join(
    intervals: DataFrame,
    dates: tuple[Column, Column],
    calendar: DataFrame,
    bounds: tuple[str, str],
) -> DataFrame:
    """Join each interval to every calendar period that it overlaps by at least one day.

    ``dates`` are the start and end of an interval and ``bounds`` those of a period, all inclusive.
    Both sides are exploded by year to make this an equi-join; pairs are deduplicated by keeping
    only the year in which the overlap starts. Rows with null or reversed bounds never match.
    """
    period = (F.col(bounds[0]), F.col(bounds[1]))
    overlap_start = F.greatest(dates[0], period[0])
    overlap_end = F.least(dates[1], period[1])
    return (
        lookup_join(
            _explode_years(intervals, *dates),
            _explode_years(calendar, *period),
            ["_year"],
        )
        .filter(
            (overlap_start <= overlap_end) & (F.year(overlap_start) == F.col("_year"))
        )
        .drop("_year")
    )


def endpoint_join(
    intervals: DataFrame,
    endpoints: tuple[str, str],
    calendar: DataFrame,
    bounds: tuple[str, str],
) -> DataFrame:
    """Join each interval to the calendar periods containing either endpoint, one row per pair."""
    start = F.col(endpoints[0])
    exploded = intervals.select(
        "*", F.posexplode(F.array(*endpoints)).alias("_endpoint", "_day")
    )
    contains_start = F.coalesce(
        start.between(F.col(bounds[0]), F.col(bounds[1])), F.lit(False)
    )
    return (
        overlap_join(exploded, (F.col("_day"), F.col("_day")), calendar, bounds)
        .filter((F.col("_endpoint") == 0) | ~contains_start)
        .drop("_endpoint", "_day")
    )


def count_open_intervals_per_day(
    intervals: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count open intervals per group and ``day`` as ``open_spans``; ``end`` is exclusive.

    Intervals become +1 and -1 deltas that are summed per day, so only the result is exploded to days.
    """
    deltas = F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("step")),
        F.struct(F.col(end).alias("day"), F.lit(-1).alias("step")),
    )
    window = Window.partitionBy(*by).orderBy("day")
    return (
        intervals.select(*by, F.inline(deltas))
        .groupBy(*by, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("open_spans", F.sum("step").over(window))
        .withColumn("last_day", F.date_sub(F.lead("day").over(window), 1))
        .filter(F.col("open_spans") > 0)
        .select(
            *by, F.explode(F.sequence("day", "last_day")).alias("day"), "open_spans"
        )
    )


def _explode_years(df: DataFrame, start: Column, end: Column) -> DataFrame:
    years = F.when(start <= end, F.sequence(F.year(start), F.year(end)))
    return df.withColumn("_year", F.explode(years))
