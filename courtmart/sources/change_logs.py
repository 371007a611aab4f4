"""Merge-on-read upserts for keys that span the whole table, at a cost proportional to batch size.

Rewriting partitions would mean a full table rewrite for every batch. Instead, each batch writes
only its changed rows, readers take each key's rows from its latest batch, and the changes are
periodically compacted into the base partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.operators.joins import lookup_join
from courtmart.sources.merges import complete_pending, rewrite_partitions
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse

FOLD_EVERY = 32
BASE_SLOT = -1


@dataclass(frozen=True)
class ChangeLog:
    """Change log backing the view ``name``. A batch must include all current rows for its keys."""

    name: str
    table: Table
    key: tuple[str, ...]

    @classmethod
    def declare(
        cls, layer: str, name: str, columns: Mapping[str, str], key: Sequence[str]
    ) -> Self:
        """Define a log with a base partition and one slot per batch since the last compaction."""
        stored_columns = {**columns, "batch_id": "bigint", "slot": "int"}
        table = Table(layer, f"{name}_changes", stored_columns, partition_by=("slot",))
        return cls(f"{layer}.{name}", table, tuple(key))

    def upsert(
        self, warehouse: Warehouse, changes_df: DataFrame, batch_id: int
    ) -> None:
        """Write a batch's changes. Batch IDs increment from 0; the latest batch can be replayed."""
        slot = batch_id % FOLD_EVERY
        if batch_id and not slot:

            def compact_into_base(stored: DataFrame) -> DataFrame:
                prior_df = stored.filter(F.col("batch_id") < batch_id)
                return self._latest(prior_df).withColumn("slot", F.lit(BASE_SLOT))

            rewrite_partitions(
                warehouse, self.table, range(BASE_SLOT, FOLD_EVERY), compact_into_base
            )
        batch_df = changes_df.withColumns(
            {"batch_id": F.lit(batch_id), "slot": F.lit(slot)}
        )
        warehouse.overwrite_partitions(self.table, batch_df)

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest rows for each key."""
        return self._latest(warehouse.read(self.table)).drop("batch_id")

    def before(
        self, warehouse: Warehouse, batch_id: int, keys_df: DataFrame
    ) -> DataFrame:
        """Return the latest rows for the given keys prior to ``batch_id``, even on a replay.

        Write out derived results before ``upsert``, whose compaction replaces the source files.
        """
        complete_pending(warehouse, self.table)
        prior_df = warehouse.read(self.table).filter(F.col("batch_id") < batch_id)
        distinct_keys_df = keys_df.select(*self.key).distinct()
        return self._latest(
            lookup_join(prior_df, distinct_keys_df, self.key, "left_semi")
        ).drop("batch_id")

    def create_view(self, warehouse: Warehouse) -> None:
        """Create or replace the SQL view over the current rows."""
        query = self._latest_sql(warehouse.name(self.table))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.prefix}{self.name} AS {query}"
        )

    def _latest(self, stored: DataFrame) -> DataFrame:
        return stored.sparkSession.sql(self._latest_sql("{stored}"), stored=stored)

    def _latest_sql(self, source: str) -> str:
        rank_sql = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY batch_id DESC)"
        )
        return f"SELECT * EXCEPT (slot, age) FROM (SELECT *, {rank_sql} age FROM {source}) WHERE age = 1"
