"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of every data file under ``folder``."""
    return spark.read.load(folder, format="binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so the catalog and readers resolve it identically."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Return the lines of a small text file, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file. The write is not atomic, so an interruption can leave it truncated."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write("\n".join(lines).encode())
