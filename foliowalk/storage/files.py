"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def expand_glob(spark: SparkSession, pattern: str) -> tuple[str, list[str]]:
    """Return the file system URI and the paths matching a path or glob. Raise ``FileNotFoundError`` if none match."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    if not (matches := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(f"nothing lies at {pattern}")
    fs_uri = fs.makeQualified(resolve_hadoop_path(spark, "/")[1]).toUri().toString()
    return fs_uri, [status.getPath().toUri().getPath() for status in matches]


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path exists, so a job can fail before computing its results."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(
                f"{path} already exists; results are never overwritten"
            )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file using :func:`publish_bytes`."""
    publish_bytes(spark, path, text.encode())


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
