"""Hadoop FileSystem helpers for file listing and marker files (HDFS, S3, local)."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List paths under `base_dir` matching a glob, or an empty list if the directory is missing."""
    fs, hadoop_path = resolve_filesystem(spark, f"{escape_glob(base_dir)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_empty_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield (path, modification time in ms) for each zero-byte file at or under a path or glob."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    for root in fs.globStatus(hadoop_path) or []:
        file_iterator = fs.listFiles(root.getPath(), True)
        while file_iterator.hasNext():
            if not (status := file_iterator.next()).getLen():
                yield status.getPath().toString(), status.getModificationTime()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote during this run."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
