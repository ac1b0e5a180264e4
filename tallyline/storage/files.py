"""Small text file I/O and directory listings on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, fs_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files matching a glob pattern."""
    fs, fs_path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().getName() for status in fs.globStatus(fs_path) or ())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _resolve_hadoop_path(spark, path)
    return fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile()


def read_text(spark: SparkSession, path: str) -> str:
    fs, fs_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    temp_path = fs_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(fs_path) or not fs.rename(temp_path, fs_path):
        raise FileExistsError(f"Another writer created {path} first.")
