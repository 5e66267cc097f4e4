"""Helpers for marker and manifest files on any Hadoop-compatible file system. None of them delete files."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob_statuses(spark: SparkSession, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_statuses(spark, pattern)) > 0


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def is_empty_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        file_system.isDirectory(path)
        and not file_system.listStatusIterator(path).hasNext()
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path (absolute, with a scheme), in the form Spark uses for file paths."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_data_files(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list the `path`, `length` and `modificationTime` of data files without reading their content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(locations))
        .drop("content")
    )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    write_bytes(spark, location, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, location: str) -> Any:
    """Parse a JSON file. Return None if it is missing or malformed, for example after a partial write."""
    if not is_file(spark, location):
        return None
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
