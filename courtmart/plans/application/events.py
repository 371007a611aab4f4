"""The append-only user event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart import schemas
from courtmart.sources.inputs import read_input
from courtmart.sources.merges import complete_pending
from courtmart.sources.tables import Table, text_columns
from courtmart.sources.warehouse import Warehouse

EVENTS = Table(
    "application",
    "user_events",
    {**text_columns("event_id", "given_id"), **schemas.USER_EVENTS.columns},
)


def fill_missing_ids(events: DataFrame) -> DataFrame:
    """Fill each null ``event_id`` with a random UUID, keeping the original in ``given_id``."""
    id_columns = {
        "given_id": F.col("event_id"),
        "event_id": F.coalesce("event_id", F.uuid()),
    }
    return events.withColumns(id_columns)


def append_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append a batch of events after filling in missing IDs."""
    complete_pending(warehouse, EVENTS)
    warehouse.append(EVENTS, fill_missing_ids(events))


def append_by_id_presence(warehouse: Warehouse, events: DataFrame) -> None:
    """Append events with and without an ID as two separate batches."""
    append_events(warehouse, events.filter(F.col("event_id").isNotNull()))
    append_events(warehouse, events.filter(F.col("event_id").isNull()))


def user_events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the events with an ID, then those without one, and return the event table."""
    warehouse = Warehouse.scratch(spark)
    append_by_id_presence(warehouse, read_input(spark, data_dir, schemas.USER_EVENTS))
    return warehouse.read(EVENTS)
