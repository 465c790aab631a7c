"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def validate_output_folders(spark: SparkSession, *folders: str) -> None:
    """Fail fast if any output folder already exists or is listed more than once."""
    if len({folder.rstrip("/") for folder in folders}) < len(folders):
        raise ValueError(f"Output folders must differ: {', '.join(folders)}")
    for folder in folders:
        if exists(spark, folder):
            raise FileExistsError(f"Output folder already exists: {folder}")


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or ``None``."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read an entire metadata file as text."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a metadata file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"Another writer has published {path}")


@contextmanager
def published_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder and, on success, rename it to ``path``, which must not exist."""
    validate_output_folders(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        yield staging_path.toString()
        if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
            raise FileExistsError(f"Another writer has published {path}")
    finally:
        fs.delete(staging_path, True)
