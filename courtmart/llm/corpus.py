"""Corpus table schemas and helpers for joining operator decisions back to documents.

Operators compute decisions on narrow rows to avoid shuffling the text. Decisions are joined back
on ``DOCUMENT_KEY``, a composite key of the id and a hash of the text, so that they match the right
row even if ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.operators.joins import broadcast_if_small, lookup_join
from courtmart.sources.tables import Table, text_columns
from courtmart.storage import write_scratch_table

DOCUMENTS = Table(
    "corpus",
    "documents",
    {"doc_id": "bigint", **text_columns("text", "lang", "source"), "n_chars": "bigint"},
)
LABELS = Table(
    "corpus", "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}
)
BENCHMARK = Table("corpus", "benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("corpus", "pages", {"page_id": "bigint", **text_columns("url", "html")})
EMBEDDINGS = Table(
    "corpus", "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}
)

DOCUMENT_KEY = ("doc_id", "fingerprint")


def document_key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("fingerprint"),
    ]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of a document's id assigns it to ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exponential_draw(seed: int) -> Column:
    """Draw a standard exponential per ``DOCUMENT_KEY``, deterministic across runs and retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12)
    return -F.log((bits + 0.5) / 2**52)


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents with narrow ``decisions`` on ``DOCUMENT_KEY``.

    The document's columns are nested in the ``document`` struct to avoid name collisions. If
    ``decisions`` is small, it is broadcast so that the text is not shuffled.
    """
    keyed_docs = docs.select(*document_key_columns(), F.struct("*").alias("document"))
    decision_lookup = broadcast_if_small(write_scratch_table(decisions))
    return lookup_join(keyed_docs, decision_lookup, DOCUMENT_KEY, how, nulls_match=True)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``DOCUMENT_KEY``, keeping all document columns."""
    return join_decisions(docs, rejected.select(*DOCUMENT_KEY), "left_anti").select(
        "document.*"
    )
