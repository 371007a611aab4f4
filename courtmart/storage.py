"""Shared cluster storage for checkpoints, scratch directories and small metadata files."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from courtmart.session import SMALL_ARROW_BATCHES, is_local, unless_set

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MATERIALIZE_SETTINGS = {
    **SMALL_ARROW_BATCHES,
    # Shuffle files are not needed after the write, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_scratch_folder: ContextVar[str] = ContextVar("scratch_folder")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``, which is optional in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="courtmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    default_root = f"{shared_folder(spark).rstrip('/')}/courtmart"
    return f"{_scratch_folder.get(default_root)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new directory that is deleted on success and kept for recovery on failure.

    It is created under ``parent``, which defaults to the scratch directory.
    """
    folder = (
        f"{parent}/{uuid.uuid4().hex}" if parent else scratch_path(spark, "staging")
    )
    make_folder(spark, folder)
    yield folder
    _remove_scratch_folder(spark, folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch data to a new directory that is deleted on success.

    Results that depend on scratch data must be written or collected before the block exits.
    Blocks may be nested, and the scratch directory is thread-local.
    """
    with staging_folder(spark) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def write_scratch_table(
    rows: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so downstream plans get accurate size statistics.

    A checkpoint inherits its plan's size estimate, and estimates multiply across iterative joins.
    The table is read back in ``read_session``, which defaults to the session of ``rows``.
    """
    spark = read_session or rows.sparkSession
    return _stored(spark, rows, scratch_path(spark, "table"))


def materialize_to_folder(folder: str, rows: DataFrame) -> DataFrame:
    """Like ``write_scratch_table``, but write to a new ``folder``, e.g. to outlive scratch data."""
    return _stored(rows.sparkSession, rows, folder)


class LoopState:
    """Scratch table for an iterative computation. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next iteration and delete the previous one, invalidating plans that read it."""
        spark = rows.sparkSession
        previous_path = self._path
        self._path = scratch_path(spark, "pass")
        stored = _stored(spark, rows, self._path)
        if previous_path:
            _remove_scratch_folder(spark, previous_path)
        return stored


@contextmanager
def cached_by(stored: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache a stored table, partitioned and sorted by ``key``, for repeated window operations.

    This avoids a shuffle per iteration. Partitions lost with an executor are reread from the table.
    """
    num_partitions = max(stored.rdd.getNumPartitions(), 1)
    cached_df = (
        stored.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with unless_set(rows.sparkSession, _MATERIALIZE_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _remove_scratch_folder(spark: SparkSession, scratch: str) -> None:
    """Recursively delete a randomly named directory created by this process."""
    fs, path = _get_fs_and_path(spark, scratch)
    fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, as PySpark has no file API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
