"""Helpers for building synthetic test corpora."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *"fingerprint document count words node size shard slot copies keep score key row".split(),
    *"unit copy weight quality hash tree rank findings labels".split(),
    "odd.name",
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def prose(seed: int, n_words: int = 60) -> str:
    """Generate a text of random words. Texts with different seeds share no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)
    )


LONG_TEXT = prose(10**6, 200_000)
# Null and blank texts, a null id, a duplicate row, a duplicate id and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, prose(4)),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose(6)),
    (6, prose(7)),
    (8, LONG_TEXT),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Append ``COLLIDING_COLUMNS`` as literal columns to expose column name collisions."""
    return df.select("*", *(F.lit("clash").alias(name) for name in COLLIDING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])`` rows, adding colliding columns."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    schema = "doc_id long, text string, lang string, source string"
    return with_colliding_columns(frame(spark, schema, padded_rows))


def split_ascii_words(text: str | None) -> list[bytes]:
    """Split text into byte tokens on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
