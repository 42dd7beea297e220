"""Materialize intermediate results in the cluster's shared checkpoint folder.

A result used by several passes is written once. Unlike a cache, it survives executor loss, gives
every pass identical values, and supports column pruning on each read.

Means are also materialized before being used as ranking or shuffle keys. A retried task may sum
doubles in a different order, and even a last-bit difference in a mean could move its row to another
partition, causing it to be double-counted or dropped.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.sources.files import hadoop_path, delete_temp_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created within the innermost active scratch_scope.
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scrollgauge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder that is deleted when its scope or the application exits."""
    folder = (
        f"{get_checkpoint_folder(spark).rstrip('/')}/scrollgauge-{uuid.uuid4().hex}"
    )
    fs, jvm_path = hadoop_path(spark, folder)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit; results must be written elsewhere first."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            delete_temp_folder(spark, folder)


def _write_and_read(df: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch folder and return a DataFrame that reads it back."""
    spark = df.sparkSession
    return _write_and_read(df, create_scratch_folder(spark), spark)


@contextmanager
def materialized(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but bind the copy to ``spark`` and delete it when the block exits.

    Streaming queries use this per micro-batch to keep scratch storage from growing over time.
    """
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_read(df, folder, spark)
    finally:
        delete_temp_folder(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike :func:`materialize`, keeps partitions and row order."""
    spark = df.sparkSession
    folder = get_checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _scoped_folders.get([]).append(checkpoint_path.get())
    return checkpointed_df
