"""File utilities for any Hadoop-compatible file system, resolved from the path."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named subdirectory that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a marker or a model.

    The text goes to a temporary file first, so an existing file is replaced only after the write completes.
    """
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _resolve(spark, path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def read_text(spark: SparkSession, path: str, default: str | None = None) -> str:
    """Read a small UTF-8 file. If it is missing, return `default` when given, or raise `FileNotFoundError`."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        if default is None:
            raise FileNotFoundError(path)
        return default
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
