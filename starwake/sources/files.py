"""File utilities that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or ()]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sorted order, or None, without fetching the other names."""
    fs, path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a scratch folder created by this application for deletion on exit."""
    fs, path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(path)


def remove_now(spark: SparkSession, own_folder: str) -> None:
    """Immediately delete a folder that was registered with `remove_at_exit`."""
    fs, path = _get_fs_and_path(spark, own_folder)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a file atomically by renaming a temp file. Raise FileExistsError if it exists."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{name}")
    _, temp_path = _get_fs_and_path(spark, f"{folder}/.{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{folder}/{name}")
