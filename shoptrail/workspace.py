"""Storage for intermediate job data.

Data that must outlive an executor is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="shoptrail-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is running in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_local_folder()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path in the shared folder for one run of ``job``."""
    return f"{get_shared_folder(spark)}/shoptrail/{job}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _store(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = new_run_folder(spark, "scratch")
    rows.write.parquet(folder, mode="errorifexists")
    fs, path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder), folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a new table in the shared folder, which is deleted when the application exits.

    This truncates the lineage like ``DataFrame.checkpoint``, but also provides column pruning and accurate size
    statistics for join planning. A checkpoint retains a size estimate that grows with every join in a loop.
    """
    return _store(rows)[0]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


class ScratchSpace:
    """Scopes intermediate tables to a ``with`` block, so that disk usage does not accumulate over a long job."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but delete the table when the block exits and its shuffle files immediately."""
        with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            table, folder = _store(rows)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. They must not be read afterwards."""
        for table in tables:
            fs, path = resolve_hadoop_path(table.sparkSession, self._folders.pop(table))
            fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
