"""File operations that Spark's readers and writers lack, on any file system Spark can reach."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """``(file system, path)`` of ``path`` as objects of Hadoop's file API."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    fs, located = file_system(spark, path)
    return fs.exists(located)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; readers see all of it at once on file systems with atomic renames."""
    fs, located = file_system(spark, source)
    _, goal = file_system(spark, target)
    fs.mkdirs(goal.getParent())
    if not fs.rename(located, goal):
        raise OSError(f"cannot rename {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling code has made in this run."""
    fs, located = file_system(spark, folder)
    fs.delete(located, True)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """The files directly in ``folder`` that Spark reads, by name; none if the folder is missing."""
    fs, located = file_system(spark, folder)
    if not fs.exists(located):
        return []
    names = [found.getPath().toString() for found in fs.listStatus(located) if found.isFile()]
    return sorted(name for name in names if name.rsplit("/", 1)[-1][0] not in "._")


def text_lines(spark: SparkSession, folder: str) -> Iterator[str]:
    """The lines of a folder's text files in the order of their names, from a local copy of one file at a time."""
    with tempfile.TemporaryDirectory() as made:
        copy = os.path.join(os.path.realpath(made), "lines.txt")
        for name in data_files(spark, folder):
            fs, located = file_system(spark, name)
            # the copy has no checksum file, and the original stays
            fs.copyToLocalFile(False, located, file_system(spark, f"file://{copy}")[1], True)
            with open(copy, encoding="utf-8", newline="\n") as lines:
                for line in lines:
                    yield line.removesuffix("\n")


def date_in_turn(spark: SparkSession, files: list[str]) -> None:
    """Give each file a modification time later than that of the file before it.

    Streams take files in the order of these times. They count in milliseconds
    and end at the newest file's own time. On stores that cannot change them,
    the times of writing stay.
    """
    if not files:
        return
    fs, _ = file_system(spark, files[0])
    located = [file_system(spark, name)[1] for name in files]
    last = max(fs.getFileStatus(path).getModificationTime() for path in located)
    for number, path in enumerate(located):
        fs.setTimes(path, last - len(files) + 1 + number, -1)
