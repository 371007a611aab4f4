"""Parquet tables in the Spark catalog, with one namespace per layer under a single root path."""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from courtmart import storage
from courtmart.session import unless_set
from courtmart.sources import labels
from courtmart.sources.inputs import MARKER, read_input
from courtmart.sources.tables import Table

logger = logging.getLogger(__name__)

# A task falls back to sorting rows by partition only once it has this many files open.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class Warehouse:
    """The tables under ``location``, registered in the catalog as ``<prefix><layer>.<name>``.

    Tables written by an earlier process are registered on first use, so no metastore is needed.
    Warehouses that share a catalog need different prefixes. Concurrent writes to a table are not
    supported. A directory containing unrelated data is rejected, so replacing a table can only
    overwrite rows written by this library.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "") -> None:
        self.spark = spark
        self.location = storage.qualify_path(spark, str(location))
        self.prefix = prefix
        self._mounts: dict[Table, Callable[[], DataFrame]] = {}
        self._registered: set[Table] = set()
        contents = storage.list_names(spark, self.location)
        if not contents:
            storage.make_folder(spark, f"{self.location}/{MARKER}")
        elif MARKER not in contents:
            raise ValueError(f"{self.location} is neither empty nor a warehouse.")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(
            spark,
            storage.scratch_path(spark, "warehouse"),
            f"w{uuid.uuid4().hex[:12]}_",
        )

    def mount(self, data_dir: str, *tables: Table) -> Self:
        """Read ``tables`` in place from an input directory. Mounted tables are read-only."""
        for table in tables:
            self._mounts[table] = partial(read_input, self.spark, data_dir, table)
        return self

    def mount_rows(self, table: Table, rows: DataFrame) -> Self:
        """Mount an arbitrary DataFrame as a read-only table."""
        self._mounts[table] = lambda: rows
        return self

    def notes_path(self, name: str) -> str:
        """Return a path for internal warehouse metadata, such as a streaming checkpoint."""
        return f"{self.location}/{MARKER}/{name}"

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{table}"

    def path(self, table: Table) -> str:
        """Return the table's data directory."""
        return f"{self.location}/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table is mounted or exists in storage."""
        return table in self._mounts or storage.exists(self.spark, self.path(table))

    def read(self, table: Table, *metadata_fields: str) -> DataFrame:
        """Read the table with columns in declared order, plus any given ``_metadata`` fields."""
        if table in self._mounts:
            return self._mounts[table]()
        if not self.exists(table):
            raise LookupError(f"{table} has not been built in {self.location}.")
        self.create(table)
        self.spark.catalog.refreshTable(self.name(table))
        df = self.spark.table(self.name(table))
        metadata_cols = [f"_metadata.{f}" for f in metadata_fields]
        if not self._has_digested_labels(table):
            return df.selectExpr(*labels.from_stored_sql(table, False), *metadata_cols)
        # Use two scans so that partition pruning still applies to unhashed partition values.
        unhashed_df, hashed_df = (
            df.filter(F.expr(labels.is_digested_sql(table)) == is_hashed).selectExpr(
                *labels.from_stored_sql(table, is_hashed), *metadata_cols
            )
            for is_hashed in (False, True)
        )
        return unhashed_df.union(hashed_df)

    def create(self, table: Table) -> None:
        """Create the table and its namespace if they do not exist, preserving existing rows."""
        if table in self._mounts:
            raise PermissionError(
                f"{table} is mounted from an input folder and is read-only."
            )
        if table in self._registered:
            return
        self._create_namespace(table.layer)
        if not self.spark.catalog.tableExists(self.name(table)):
            self._declare(table)
        self._registered.add(table)

    def drop(self, table: Table) -> None:
        """Drop the table from the catalog. As with any external table, its files are kept."""
        if self.exists(table):
            self.create(table)
            self.spark.sql(f"DROP TABLE {self.name(table)}")
            self._registered.discard(table)

    def recreate(self, table: Table) -> None:
        """Drop the table if it exists and recreate it empty."""
        if self.exists(table):
            self.drop(table)
            writer = self._no_rows(table).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(self.path(table), "overwrite", list(table.partition_by))
        self.create(table)

    def replace(self, table: Table, rows: DataFrame, grouped: bool = False) -> None:
        """Create or fully overwrite the table, keeping the old data if computing ``rows`` fails."""
        existed = self.exists(table)
        if not table.partition_by:
            self.overwrite(table, storage.checkpoint(rows) if existed else rows)
            return
        # Spark swaps partitions only after all are written. Any with an old file got no new rows.
        old_files = self._first_files(table) if existed else set()
        self.overwrite_partitions(table, rows, grouped)
        for partition in old_files and old_files & self._first_files(table):
            self.empty_partition(table, partition.asDict())

    def copy_in(self, data_dir: str, *tables: Table) -> None:
        """Replace ``tables`` with copies from an input directory. Unlike mounts, they are writable.

        There is no shuffle: each input split produces one file per table partition it contains.
        """
        with unless_set(self.spark, _CONCURRENT_WRITER_SETTINGS):
            for table in tables:
                self.replace(
                    table, read_input(self.spark, data_dir, table), grouped=True
                )

    def create_as(self, layer: str, name: str, rows: DataFrame) -> Table:
        """Create or replace a table from a query's schema and rows, and return its definition."""
        table = Table(layer, name, dict(rows.dtypes))
        # Materialize first, so the query can read the old table and a failure leaves it intact.
        rows = storage.checkpoint(rows)
        self.recreate(table)
        self.overwrite(table, rows)
        return table

    def append(self, table: Table, rows: DataFrame, attempt: int | None = None) -> None:
        """Append rows as new files, leaving existing files unchanged.

        Hadoop's committer would also commit unfinished files left by a killed process. A job that
        can be retried prevents this by passing a previously unused ``attempt`` number.
        """
        self.create(table)
        writer = (
            _rebalance_by_partition(rows, table)
            .selectExpr(*labels.to_stored_sql(table))
            .write
        )
        if attempt is None:
            writer.insertInto(self.name(table))
            return
        writer = writer.option("mapreduce.job.application.attempt.id", attempt)
        writer.parquet(self.path(table), "append", list(table.partition_by))
        if table.partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions in ``rows``, or an unpartitioned table, without a shuffle."""
        self.create(table)
        rows.selectExpr(*labels.to_stored_sql(table)).write.insertInto(
            self.name(table), overwrite=True
        )

    def overwrite_partitions(
        self, table: Table, rows: DataFrame, grouped: bool = False
    ) -> None:
        """Overwrite only the partitions present in ``rows``, so reruns are idempotent.

        Pass ``grouped`` to skip the shuffle if the rows are already grouped by partition.
        """
        if not table.partition_by:
            raise ValueError(f"{table} is not partitioned.")
        self.overwrite(table, rows if grouped else _rebalance_by_partition(rows, table))

    def load_batch(self, table: Table, batch_df: DataFrame) -> None:
        """Overwrite the partitions in a batch and log the row count observed during the write."""
        observation = Observation()
        observed_df = _rebalance_by_partition(batch_df, table).observe(
            observation, F.count("*").alias("rows")
        )
        self.overwrite_partitions(table, observed_df, grouped=True)
        if row_count := observation.get["rows"]:
            logger.info("%s: loaded a batch of %d rows", table, row_count)
        else:
            logger.info("%s: skipped a batch of 0 rows", table)

    def empty_partition(self, table: Table, partition: Mapping[str, object]) -> None:
        """Truncate one partition, which a dynamic partition overwrite cannot do."""
        self.create(table)
        partition_values = {name: partition[name] for name in table.partition_by}
        for name in labels.string_partition_columns(table):
            query = f"SELECT {labels.folder_label_sql(name)} FROM VALUES (:label) AS given (`{name}`)"
            partition_values[name] = (
                self.spark.sql(query, args={"label": partition_values[name]}).first()[0]
                or None
            )
        spec = ", ".join(f"`{name}` = :{name}" for name in table.partition_by)
        nulls = ", ".join(
            "NULL"
            for _ in (*table.data_columns, *labels.string_partition_columns(table))
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name(table)} PARTITION ({spec}) SELECT {nulls} WHERE false",
            args=partition_values,
        )

    def _has_digested_labels(self, table: Table) -> bool:
        if not labels.string_partition_columns(table):
            return False
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return any(
            f"={labels.DIGEST_PREFIX}" in partition for (partition,) in partitions
        )

    def _first_files(self, table: Table) -> set[Row]:
        by_partition = self.read(table, "file_name").groupBy(*table.partition_by)
        return set(by_partition.agg(F.min("file_name")).collect())

    def _create_namespace(self, layer: str) -> None:
        namespace = f"{self.prefix}{layer}"
        layer_path = f"{self.location}/{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION :folder",
            args={"folder": layer_path},
        )
        actual_path = unquote(self.spark.catalog.getDatabase(namespace).locationUri)
        if storage.qualify_path(self.spark, actual_path) != layer_path:
            raise ValueError(
                f"The namespace {namespace} lies at {actual_path}; choose another prefix."
            )

    def _declare(self, table: Table) -> None:
        has_files = bool(storage.list_names(self.spark, self.path(table)))
        storage.make_folder(self.spark, self.path(table))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        # Set dynamic overwrite as a table option so it applies regardless of the session config.
        # As a writer option it would be ignored, and every partition would be overwritten.
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name(table)} ({labels.stored_schema(table)})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')
            {partition_clause} LOCATION :folder
            """,
            args={"folder": self.path(table)},
        )
        if has_files and table.partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _no_rows(self, table: Table) -> DataFrame:
        null_cols = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
        ]
        return self.spark.range(0).select(null_cols)


def _rebalance_by_partition(rows: DataFrame, table: Table) -> DataFrame:
    """Shuffle by partition columns to avoid small files; AQE splits skewed partitions."""
    if not table.partition_by:
        return rows
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", *table.partition_by)
    # Without AQE the hint is ignored, and every task would write a file to every partition.
    return rows.repartition(*table.partition_by)
