"""Batch selection for partitions that received more than one batch."""

import json
import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import read_text_file, write_scratch_table, write_text_file

logger = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Metadata for a crawl or pull: timestamp in microseconds, size and load number."""

    as_of: int
    size: int
    load: int


class LoadLog:
    """Load state of a raw table, persisted so that any process can read it.

    ``holds`` maps each partition to its current batch, and ``seen`` maps each processed crawl's
    timestamp to its size. The log has one entry per partition and per crawl, never per row. It is
    saved after the data is written, so an interrupted load is repeated on the next run.
    """

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._spark = warehouse.spark
        self._note = f"{warehouse.path(table)}/_loads"
        last_load, seen, batches = json.loads(
            read_text_file(self._spark, self._note) or "[0, [], []]"
        )
        self.load: int = last_load + 1
        self.seen: dict[int, int] = dict(seen)
        self.holds = {tuple(partition): Batch(*batch) for partition, batch in batches}

    def offer(self, partition: tuple[str, ...], as_of: int, size: int = 0) -> bool:
        """Try to register a batch as the partition's current one and return whether it is accepted.

        The batch is rejected if the partition has a newer batch or a larger version of this one.
        """
        if partition in self.holds and (as_of, size) < self.holds[partition][:2]:
            return False
        self.holds[partition] = Batch(as_of, size, self.load)
        return True

    def save(self) -> None:
        """Persist the log, marking the accepted batches as written."""
        entries = [self.load, list(self.seen.items()), list(self.holds.items())]
        write_text_file(self._spark, self._note, json.dumps(entries))


def partition_filter(
    columns: Sequence[str], partitions: Collection[tuple[str, ...]]
) -> Column:
    """Build a predicate matching string columns to ``partitions`` that allows partition pruning."""
    encoded_key = F.concat_ws("/", *map(F.hex, columns))
    target_keys = [
        "/".join(v.encode().hex().upper() for v in values) for values in partitions
    ]
    return F.col(columns[0]).isin({p[0] for p in partitions}) & encoded_key.isin(
        target_keys
    )


def log_batch(
    table: Table, partition: Sequence[str], batch: object, rows: int, loaded: bool
) -> None:
    """Log a batch's row count for a partition and whether it was skipped."""
    outcome = f"{rows} rows" if loaded else f"{rows} rows, skipped"
    logger.info("%s: batch %s of %s has %s", table, "/".join(partition), batch, outcome)


def keep_latest_batches(
    df: DataFrame, table: Table, batch_col: str, rows: Column
) -> DataFrame:
    """Keep only the latest non-empty batch for each partition of ``table``.

    The result is the same as loading all batches in order, but each partition is written once.
    ``rows`` is the number of table rows per input row. Every batch is logged with its size.
    """
    keys = list(table.partition_by)
    sizes = df.groupBy(*keys, batch_col).agg(F.sum(rows).alias("rows"))
    if logger.isEnabledFor(logging.INFO):
        for *partition, batch, size in sizes.orderBy(
            batch_col, *keys
        ).toLocalIterator():
            log_batch(table, partition, batch, size, loaded=size > 0)

    latest = (
        sizes.filter("rows > 0").groupBy(*keys).agg(F.max(batch_col).alias(batch_col))
    )
    return lookup_join(df, write_scratch_table(latest), [*keys, batch_col], "left_semi")
