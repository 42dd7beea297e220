"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def delete_temp_folder(spark: SparkSession, made_here: str) -> None:
    """Recursively delete a temporary folder created by this run."""
    fs, jvm_path = hadoop_path(spark, made_here)
    fs.delete(jvm_path, True)
    fs.cancelDeleteOnExit(jvm_path)


def list_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths matching a glob pattern in descending name order."""
    fs, jvm_path = hadoop_path(spark, pattern)
    matches = fs.globStatus(jvm_path) or []
    for index in reversed(range(len(matches))):
        yield matches[index].getPath().toString()


def name_of(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails without overwriting if the file already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file like :func:`write_text`, but atomically, by renaming a temporary file."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path) or not fs.rename(hadoop_path(spark, temp_path)[1], jvm_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
