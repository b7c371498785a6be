"""Intermediate results, materialized in the shared folder set by ``spark.checkpoint.dir``.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics, so that Spark broadcasts it only when it really is small.
Each process uses its own subfolder, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from callweave.session import is_local
from callweave.storage import files

_PROCESS_FOLDER = f"callweave-{uuid.uuid4().hex}"
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def process_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder, creating it if needed."""
    folder = f"{shared_folder(spark)}/{_PROCESS_FOLDER}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the process or the enclosing ``temporary_scratch`` exits."""
    return f"{_temporary_folder.get() or process_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data written inside the block on exit. Required for long-running jobs."""
    folder = scratch_path(spark)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        _delete_scratch_path(spark, folder)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back with ``spark``, or with its own session by default."""
    spark = spark or df.sparkSession
    return _write_and_read(spark, df, scratch_path(spark))


class Measured:
    """Materialized ``rows``, with their ``count`` and other metrics (``measures``) observed on write."""

    def __init__(self, df: DataFrame, **metrics: Column):
        self._spark = df.sparkSession
        self._path = scratch_path(self._spark)
        observation = Observation()
        metric_columns = (
            metric.alias(name)
            for name, metric in {"count": count("*"), **metrics}.items()
        )
        self.rows = _write_and_read(
            self._spark, df.observe(observation, *metric_columns), self._path
        )
        self.measures = observation.get
        self.count: int = self.measures["count"]

    def advance(self, df: DataFrame) -> "Measured":
        """Materialize the next iteration's state, then delete this iteration's scratch data."""
        next_state = Measured(df)
        _delete_scratch_path(self._spark, self._path)
        return next_state


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
