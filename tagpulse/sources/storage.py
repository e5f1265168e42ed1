"""Folder and file operations on cluster storage through the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, root: str, column: str) -> list[int]:
    """Integer values of the ``column=N`` partition folders directly under ``root``."""
    fs, p = _path(spark, root)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return sorted(int(s.getPath().getName()[len(prefix):]) for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder a job wrote with its known ``schema``; a folder
    that is missing or holds no data files (a stream that saw no input) reads
    as an empty frame."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, none if it is missing; hidden ones are left out."""
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return [name for name in names if not name.startswith(".")]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern with wildcards."""
    fs, p = _path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file at once, with its content."""
    folder, _, name = path.rpartition("/")
    fs, hidden = _path(spark, f"{folder}/.{name}.tmp")
    stream = fs.create(hidden, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(hidden, _path(spark, path)[1]):
        raise OSError(f"{path} can't be written")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
