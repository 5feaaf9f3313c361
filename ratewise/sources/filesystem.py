"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Metadata and temporary files that Spark and Hadoop writers create alongside the data.
BOOKKEEPING_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")

# Names that Spark lists despite their leading underscore.
PARTITION_DIR_PATTERN = re.compile(r"_.*=")
SUMMARY_FILE_NAMES = ("_metadata", "_common_metadata")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that other libraries resolve it to the same filesystem as Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob_status(spark: SparkSession, pattern: str):
    """Return the JVM ``FileStatus`` array of the files and directories matching ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def list_subdir_entries(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, str]]:
    """Return ``(subdir, name)`` for entries matching ``pattern`` in the immediate subdirectories of ``folder``."""
    paths = (
        status.getPath() for status in _glob_status(spark, f"{folder}/*/{pattern}")
    )
    return [(path.getParent().getName(), path.getName()) for path in paths]


def list_hidden_entries(
    spark: SparkSession, folder: str
) -> tuple[list[str], list[tuple[str, int, int]]]:
    """Return the subdirectories and files that Spark skips as hidden, with files as ``(uri, length, modified)``.

    Globbing runs in the JVM, so the other entries are never iterated over in Python.
    """
    subdirs, files, depth = [], [], 0
    while _glob_status(spark, f"{folder}{'/*' * depth}/*"):
        for status in _glob_status(spark, f"{folder}{'/*' * depth}/[_.]*"):
            path = status.getPath().toString()
            *_, name = segments = path.split("/")[-1 - depth :]
            if any(
                map(BOOKKEEPING_FILE_PATTERN.fullmatch, segments)
            ) or PARTITION_DIR_PATTERN.match(name):
                continue
            if status.isFile():
                files.append(
                    (
                        status.getPath().toUri().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
            elif not name.startswith(SUMMARY_FILE_NAMES):
                subdirs.append(path)
        depth += 1
    return sorted(subdirs), sorted(files)


def copy(spark: SparkSession, source_uri: str, target: str) -> None:
    """Copy a file; fails if the target exists."""
    copy_args = *_get_filesystem_and_path(
        spark, unquote(source_uri)
    ), *_get_filesystem_and_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, False, spark._jsc.hadoopConfiguration()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if the path exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A temporary directory that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
