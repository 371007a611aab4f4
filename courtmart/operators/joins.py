"""Equi-joins that stay parallel under skew.

A side is broadcast only if it is known to be small, either from Spark's
``spark.sql.autoBroadcastJoinThreshold`` check or from a row count. Otherwise it is shuffled.
"""

import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join like ``df.join(lookup, on, how)``, but let adaptive query execution split skewed keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. That rules out the most common case, a
    join adjacent to an aggregation on the same keys. Prepending a hash to the join keys gives the
    join its own shuffles and a numeric sort key. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.
    """
    if any(
        df.schema[key].simpleString() != lookup.schema[key].simpleString() for key in on
    ):
        raise TypeError(f"The keys {list(on)} must have the same types on both sides.")
    key_aliases = {key: f"_lookup_{key}" for key in on}
    equal = F.equal_null if nulls_match else operator.eq
    key_conditions = [
        equal(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    )
    return joined.drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Intended for materialised tables with a few fixed-width columns, to avoid shuffling a much wider
    table. The count reads only file footers. No hint is added if the session disables broadcasts.
    """
    broadcast_disabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    )
    return (
        df if broadcast_disabled or df.count() > MAX_BROADCAST_ROWS else F.broadcast(df)
    )


def key_array_join(
    df: DataFrame, array_col: str, dimension: DataFrame, key: str
) -> DataFrame:
    """Explode the foreign keys in ``array_col`` and join each to its dimension row."""
    return lookup_join(
        df.withColumn(key, F.explode(array_col)).drop(array_col), dimension, [key]
    )


def explode_valid_periods(
    versions: DataFrame, start: str, end: str, period: str, calendar: Iterable[str]
) -> DataFrame:
    """Explode each version into one row per ``period`` in its inclusive validity range.

    ``calendar`` lists the period labels, such as a table's partition values. The result supports an
    equi-join on key and period, so a point-in-time lookup avoids comparing every row of a key with
    every version of that key.
    """
    labels = F.lit(sorted(set(calendar))).cast("array<string>")
    valid_periods = F.filter(
        labels, lambda label: label.between(F.col(start), F.col(end))
    )
    return versions.withColumn(period, F.explode(valid_periods))
