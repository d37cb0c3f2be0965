"""File and folder utilities for any Hadoop-compatible file system.

These helpers never delete existing data: replaced data is retained until its owner expires it.
"""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    statuses = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, folder: str) -> str:
    """Create a folder and its parents if they are missing, and return its path."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    return folder


def reserve_temporary(spark: SparkSession, path: str) -> str:
    """Create a temporary folder that is deleted on application exit. The path must not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    create(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def release_temporary(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by ``reserve_temporary``. No-op for any other path."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The path must not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    file_system.mkdirs(destination_path.getParent())
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")
