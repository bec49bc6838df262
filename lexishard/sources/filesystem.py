"""Helpers for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists or has any matches as a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Escape glob characters if the literal path exists, since Spark's readers expand globs."""
    fs, hadoop_path = _resolve_path(spark, path)
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path) if fs.exists(hadoop_path) else path


def list_hidden_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list paths under a pattern that Spark skips (``_`` or ``.`` name prefix)."""
    hidden_paths = []
    while True:
        fs, children_glob = _resolve_path(spark, f"{pattern}/*")
        if not fs.globStatus(children_glob):
            return hidden_paths
        statuses = fs.globStatus(_resolve_path(spark, f"{pattern}/[_.]*")[1])
        hidden_paths += [status.getPath().toString() for status in statuses]
        pattern += "/*"


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the base folder containing all files of a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and host Spark would use."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string, "{first,second}", to avoid three JVM calls per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    if not joined_paths:
        return []
    return sorted(f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:])


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a short string to a new file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a file written by :func:`create_file`."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
