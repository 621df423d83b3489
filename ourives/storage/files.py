"""File utilities that use the Spark session's Hadoop file systems and credentials."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def as_uri(spark: SparkSession, location: str) -> str:
    """Return an existing path as an escaped URI, with mounts resolved, for use outside Hadoop."""
    file_system, path = _resolve(spark, location)
    return file_system.resolvePath(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    file_system, path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = file_system.globStatus(path)
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Join the paths in the JVM to fetch them in one Py4J call instead of several calls per path.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(joined_paths.split("\0"))


def data_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the count and total bytes of files Spark would read recursively from `location`."""
    jdf = (
        spark.read.option("recursiveFileLookup", True).text(escape_glob(location))._jdf
    )
    file_index = jdf.queryExecution().analyzed().relation().location()
    return len(file_index.inputFiles()), file_index.sizeInBytes()


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    file_system, path = _resolve(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    _, temp_path = _resolve(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
