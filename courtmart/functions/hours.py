"""Timestamp truncation and formatting in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(_hours_since_epoch(timestamp) * SECONDS_PER_HOUR)


def day_label(timestamp: Column) -> Column:
    """Format the UTC date, e.g. ``2025-07-14``."""
    days = F.floor(_hours_since_epoch(timestamp) / HOURS_PER_DAY).cast("int")
    return F.date_from_unix_date(days).cast("string")


def hour_label(timestamp: Column) -> Column:
    """Format the UTC date and hour, e.g. ``2025-07-14-09``."""
    hour = F.pmod(_hours_since_epoch(timestamp), F.lit(HOURS_PER_DAY)).cast("string")
    return F.concat(day_label(timestamp), F.lit("-"), F.lpad(hour, 2, "0"))


def instant_label(timestamp: Column) -> Column:
    """Format the UTC timestamp, e.g. ``2025-07-14T04:00:00.000000``."""
    seconds = F.unix_seconds(timestamp)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        day_label(timestamp),
        F.pmod(_hours_since_epoch(timestamp), F.lit(HOURS_PER_DAY)),
        F.pmod(F.floor(seconds / 60), F.lit(60)),
        F.pmod(seconds, F.lit(60)),
        F.pmod(F.unix_micros(timestamp), F.lit(10**6)),
    )


def _hours_since_epoch(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
