"""Shared storage helpers and file system operations that Spark has no public API for."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the durable folder shared by all executors.

    It must be configured unless the session is local, in which case it defaults to a temporary
    folder that is deleted when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="epitally-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for the tables and checkpoints of one job run."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder to avoid recomputing them downstream."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to a new Parquet folder and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_with_success_marker(
    rows: DataFrame, folder: str, partition_by: list[str] | None = None
) -> None:
    """Write a new Parquet folder with a `_SUCCESS` marker, even if the cluster disables markers."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(folder, partitionBy=partition_by)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has a `_SUCCESS` marker, indicating a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def completed_at(spark: SparkSession, folder: str) -> datetime:
    """Return the modification time of the `_SUCCESS` marker in `folder`."""
    fs, marker_path = _get_hadoop_fs_and_path(spark, f"{folder}/_SUCCESS")
    mtime_ms = fs.getFileStatus(marker_path).getModificationTime()
    return datetime.fromtimestamp(mtime_ms / 1000, UTC)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a `_SUCCESS` marker for a folder that is empty or was populated by several writes."""
    fs, marker_path = _get_hadoop_fs_and_path(spark, f"{folder}/_SUCCESS")
    fs.create(marker_path).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a full URI using Spark's default file system and working directory."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class OwnedFolder:
    """A uniquely named folder owned by the current run. A run only deletes folders it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_hadoop_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a local, HDFS or object store path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
