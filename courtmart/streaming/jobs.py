"""Shared utilities for running streaming jobs and deduplicating their input."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtmart.sources.change_logs import ChangeLog
from courtmart.sources.inputs import stream_input
from courtmart.sources.tables import Table
from courtmart.sources.warehouse import Warehouse
from courtmart.storage import write_scratch_table, temporary_scratch


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates ``target`` from the input table ``source``.

    ``changes`` transforms the source stream and any static tables in ``joins`` into a stream of
    changed rows. ``apply`` writes one micro-batch of those rows, given its batch ID.
    """

    name: str
    target: Table | ChangeLog
    source: Table
    changes: Callable[..., DataFrame]
    apply: Callable[[Warehouse, DataFrame, int], None]
    joins: tuple[Table, ...] = ()

    @property
    def table(self) -> Table:
        """The table that the job writes to."""
        return self.target.table if isinstance(self.target, ChangeLog) else self.target

    def start(
        self, warehouse: Warehouse, data_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Poll for files every ``trigger_interval``, or by default stop once all are processed.

        The checkpoint is stored in the warehouse, so a restarted job resumes where it stopped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stage the batch to compute it only once and move it out of the streaming session,
            # where AQE is disabled and skewed keys and partitions would not be split.
            with temporary_scratch(warehouse.spark):
                self.apply(
                    warehouse, write_scratch_table(batch_df, warehouse.spark), batch_id
                )

        warehouse.create(self.table)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        stream_df = stream_input(warehouse.spark, data_dir, self.source)
        return (
            self.changes(stream_df, *map(warehouse.read, self.joins))
            .writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.notes_path(f"streams/{self.name}"))
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def drain(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Process all available input and return the target's current rows."""
        self.start(warehouse, data_dir).awaitTermination()
        if isinstance(self.target, ChangeLog):
            return self.target.current(warehouse)
        return warehouse.read(self.target)


def run_stream_into_scratch(
    spark: SparkSession, data_dir: str, job: StreamJob
) -> DataFrame:
    """Run a job in a scratch warehouse, reading its source and join tables from ``data_dir``."""
    return job.drain(Warehouse.scratch(spark).mount(data_dir, *job.joins), data_dir)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. The state holds each row's first and last batch timestamps,
    which are equal only while the row is new. A replayed batch keeps its original timestamp.
    """
    batch_time = F.col("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
