"""Read an input directory containing one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from courtmart import storage
from courtmart.sources import labels
from courtmart.sources.tables import Table

MAX_BYTES_PER_BATCH = 100 * 2**30
# Spark's minimum split size for a scan: the default of spark.sql.files.openCostInBytes.
MIN_SPLIT_BYTES = 4 * 2**20
# Marker subdirectory that identifies a warehouse.
MARKER = "_courtmart"


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of a table in the input directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from an input directory or an existing warehouse."""
    if storage.exists(spark, f"{data_dir}/{MARKER}"):
        reader = spark.read.schema(labels.stored_schema(table))
        stored_df = reader.parquet(f"{data_dir}/{table.layer}/{table.name}")
        return stored_df.selectExpr(*labels.from_stored_sql(table, digested=True))
    return spark.read.schema(table.schema).parquet(input_path(data_dir, table))


def read_inputs(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    path = input_path(data_dir, table)
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    if storage.is_file(spark, path):
        # A file stream requires a directory or a glob, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    A large input already has more splits than cores and is returned unchanged. The check uses the
    optimizer's size estimate, so it does not trigger a job.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(num_cores)
        if 2 * estimated_bytes <= num_cores * MIN_SPLIT_BYTES
        else df
    )
