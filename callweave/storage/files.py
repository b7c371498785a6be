"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from collections.abc import Iterable
from contextlib import closing
from itertools import accumulate

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def fits_broadcast_threshold(spark: SparkSession, folders: Iterable[str]) -> bool:
    """Return whether the folders' total size is within Spark's auto-broadcast join threshold."""
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    return all(
        size <= threshold
        for size in accumulate(size_in_bytes(spark, folder) for folder in folders)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if the file does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()
