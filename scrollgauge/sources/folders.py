"""Versioned folders, which replace data without overwriting it in place.

An in-place overwrite deletes the old files first, so data is lost if the job fails or reads from
its own output folder. Instead, each write goes to a new numbered subfolder and ends with a commit
marker. The latest committed subfolder is the current version::

    silver_usage/v00000001-load/_FINISHED
    silver_usage/v00000002-load/_FINISHED    <- current
    silver_usage/v00000003-load/             <- uncommitted, ignored

The tag after the version number identifies the write, so a restarted job can detect that its
output is already committed. Each folder supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.sources import files

DEFAULT_TAG = "load"
_CLEARED_TAG = "_cleared"
_COMMIT_MARKER = "_FINISHED"
_VERSION_DIGITS = 8


class SchemaChangeError(ValueError):
    """Raised when a write would change the stored schema without explicitly allowing it."""


@dataclass(frozen=True)
class Version:
    """A single version, stored as a numbered subfolder."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """A folder of numbered, write-once versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)

    def begun(self, tag: str | None = None) -> Iterator[Version]:
        """Yield all versions, committed or not, newest first, optionally filtered by ``tag``."""
        pattern = f"{self.path}/v{'[0-9]' * _VERSION_DIGITS}-{'*' if tag is None else validate_tag(tag)}"
        for path in files.list_descending(self.spark, pattern):
            number, _, version_tag = (
                files.name_of(path).removeprefix("v").partition("-")
            )
            yield Version(int(number), version_tag, path)

    def finished(self, tag: str | None = None) -> Iterator[Version]:
        """Yield only the committed versions from :meth:`begun`."""
        return (
            v
            for v in self.begun(tag)
            if files.exists(self.spark, f"{v.path}/{_COMMIT_MARKER}")
        )

    def current(self) -> Version | None:
        """Return the latest committed version, or None if none exists or the folder was cleared."""
        latest = next(self.finished(), None)
        return latest if latest and latest.tag != _CLEARED_TAG else None

    def superseded(self) -> list[str]:
        """Return the paths of versions that were replaced, dropped or never committed."""
        current = self.current()
        return sorted(
            v.path for v in self.begun() if v != current and v.tag != _CLEARED_TAG
        )

    @contextmanager
    def new_version(self, tag: str = DEFAULT_TAG) -> Iterator[Version]:
        """Yield a new, empty version and commit it only if the block exits without error."""
        latest = next(self.begun(), None)
        number = latest.number + 1 if latest else 1
        version = Version(
            number,
            tag,
            f"{self.path}/v{number:0{_VERSION_DIGITS}d}-{validate_tag(tag)}",
        )
        files.make_folder(self.spark, version.path)
        yield version
        files.write_text(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def clear(self) -> None:
        """Commit a tombstone so the folder has no current version. No files are deleted."""
        if self.current():
            with self.new_version(_CLEARED_TAG):
                pass


def validate_tag(tag: str) -> str:
    """Return ``tag``, raising ``ValueError`` if it is not safe to use in a file name."""
    if not re.fullmatch(r"[\w.-]+", tag, re.ASCII):
        raise ValueError(
            f"A tag may hold only letters, digits, '.', '_' and '-', not {tag!r}"
        )
    return tag


def read_folder(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current version written by :func:`replace_folder`, or an unversioned folder."""
    folder = VersionedFolder(spark, path)
    current = folder.current()
    if current is None and any(folder.begun()):
        raise FileNotFoundError(f"{path} holds no finished data")
    return spark.read.format(fmt).load(current.path if current else path)


def conform_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Reorder the columns of ``df`` to match ``target_df``, raising if names or types differ."""
    schema_diff = set(df.dtypes) ^ set(target_df.dtypes)
    if schema_diff:
        column_names = ", ".join(sorted({name for name, _ in schema_diff}))
        raise SchemaChangeError(
            f"The new rows differ from the stored ones in: {column_names}"
        )
    return df.to(target_df.schema.toNullable())


def replace_folder(
    df: DataFrame,
    path: str,
    *,
    overwrite_schema: bool = False,
    tag: str = DEFAULT_TAG,
    fmt: str = "parquet",
) -> Version:
    """Write ``df`` as the folder's new current version; ``df`` may read from the same folder.

    Raises :class:`SchemaChangeError` before writing anything if column names or types would change
    and ``overwrite_schema`` is False.
    """
    spark = df.sparkSession
    folder = VersionedFolder(spark, path)
    if not any(folder.begun()) and any(
        files.list_descending(spark, f"{folder.path}/*")
    ):
        raise FileExistsError(f"{path} holds files that something else wrote")
    if not overwrite_schema and folder.current():
        df = conform_to_schema(df, read_folder(spark, path, fmt))
    with folder.new_version(tag) as version:
        df.write.format(fmt).mode("append").save(version.path)
    return version
