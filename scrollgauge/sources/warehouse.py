"""A catalog namespace with bronze, silver and gold folders under one root."""

import hashlib
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from scrollgauge.figures import Metrics
from scrollgauge.sources import catalog, files
from scrollgauge.sources.folders import (
    DEFAULT_TAG,
    Version,
    VersionedFolder,
    conform_to_schema,
    replace_folder,
)
from scrollgauge.sources.folding import Folding, MergeOnReadTable
from scrollgauge.sources.literals import create_df, create_empty_df
from scrollgauge.sources.scratch import create_scratch_folder

LAYERS = ("bronze", "silver", "gold")

# Tags for table versions that are written incrementally after creation.
_MERGE_ON_READ = "_folding"
_STREAMED = "_streamed"


class Warehouse:
    """Manages table storage and catalog entries for all jobs.

    A table consists of a versioned folder, ``<root>/<layer>/<name>``, and an external catalog
    entry, ``<namespace>.<name>``, that points to the current version. Data is written once and
    can be read by path or by name. Replacing or dropping a table does not delete any files.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str, fmt: str):
        if not re.fullmatch(r"\w+(\.\w+)?", namespace, re.ASCII):
            raise ValueError(f"Not a valid namespace: {namespace!r}")
        self.spark = spark
        self.root = root
        self.namespace = namespace
        self.fmt = fmt
        self.written: list[Version] = []

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        fmt: str = "parquet",
    ) -> "Warehouse":
        """Open a warehouse, creating any missing namespace, layer folders and catalog entries.

        An empty catalog can be rebuilt from the folders alone. If ``namespace`` is omitted, it
        is derived from the root path. ``fmt`` is 'parquet' or 'orc'.
        """
        root = files.qualify_path(spark, root)
        namespace = (
            namespace or f"scrollgauge_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        )
        warehouse = cls(spark, root, namespace, fmt)
        catalog.create_namespace(spark, namespace, f"{root}/namespace")
        for layer in LAYERS:
            files.make_folder(spark, f"{root}/{layer}")
        for name in warehouse.table_names():
            current = warehouse.folder(name).current()
            if current.tag == _MERGE_ON_READ:
                warehouse._open_folding(name, current)
            elif warehouse._catalog_location(name) != current.path:
                warehouse._publish(
                    name, current, spark.read.format(fmt).load(current.path)
                )
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder, removed on application exit."""
        return cls.open(spark, create_scratch_folder(spark))

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified table name for use in SQL."""
        return f"{self.namespace}.{name}"

    def folder(self, name: str) -> VersionedFolder:
        """Validate the table name and return its versioned folder."""
        layer = name.partition("_")[0]
        if layer not in LAYERS or not re.fullmatch(r"[a-z0-9_]+", name):
            raise ValueError(
                f"A table name is in lower case and starts with its layer: {name!r}"
            )
        return VersionedFolder(self.spark, f"{self.root}/{layer}/{name}")

    def table_names(self, *, dropped_too: bool = False) -> list[str]:
        """List the stored tables, ordered by layer and then by name."""
        names = []
        for layer in LAYERS:
            folders = files.list_descending(
                self.spark, f"{self.root}/{layer}/{layer}_*"
            )
            names += sorted(map(files.name_of, folders))
        return [name for name in names if dropped_too or self.folder(name).current()]

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, refreshing it first to pick up rows appended by streams."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        overwrite_schema: bool = False,
        tag: str = DEFAULT_TAG,
    ) -> DataFrame:
        """Create or overwrite a table and return the stored data.

        ``df`` may read from the table it replaces. See :func:`replace_folder` for the options.
        """
        if (self._catalog_location(name) or "").endswith(_MERGE_ON_READ):
            raise ValueError(
                f"{name} is kept by another kind of job; drop it or use another name"
            )
        version = replace_folder(
            df,
            self.folder(name).path,
            overwrite_schema=overwrite_schema,
            tag=tag,
            fmt=self.fmt,
        )
        self.written.append(version)
        self._publish(name, version, df)
        return self.spark.table(self.qualified(name))

    def create_if_absent(self, name: str, df: DataFrame) -> bool:
        """Create a table from ``df``. If the table exists, do nothing and return False."""
        if self.exists(name):
            return False
        self.replace(name, df)
        return True

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. Existing rows are not rewritten."""
        if not self.create_if_absent(name, df):
            if self.folder(name).current().tag in (_STREAMED, _MERGE_ON_READ):
                raise ValueError(f"{name} is kept by another kind of job")
            conform_to_schema(df, self.read(name)).write.insertInto(
                self.qualified(name)
            )

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self._catalog_location(name)
        self.folder(name).clear()
        catalog.drop_table(self.spark, self.qualified(name))

    def folding(
        self, name: str, schema: StructType, merge_spec: Folding
    ) -> MergeOnReadTable:
        """Get or create a merge-on-read table that is updated by appending rows of ``schema``."""
        if not self._is_kept_as(name, _MERGE_ON_READ):
            self._catalog_location(name)
            with self.folder(name).new_version(_MERGE_ON_READ) as version:
                MergeOnReadTable.set_up(
                    create_empty_df(self.spark, schema),
                    merge_spec,
                    version.path,
                    self.fmt,
                )
        table = self._open_folding(name, self.folder(name).current())
        table.use(merge_spec)
        return table

    def stream_target(self, name: str, schema: StructType) -> str:
        """Return the qualified name of a streaming sink table, creating the table if needed."""
        empty_df = create_empty_df(self.spark, schema)
        if self._is_kept_as(name, _STREAMED):
            conform_to_schema(empty_df, self.read(name))
        else:
            self.replace(name, empty_df, tag=_STREAMED)
        return self.qualified(name)

    def detail(self, name: str) -> Metrics:
        """Return a table's row, column and file counts, size in bytes, format and location."""
        df = self.read(name)
        location = self._catalog_location(name)
        current = self.folder(name).current()
        is_merge_on_read = current.tag == _MERGE_ON_READ
        folders = (
            self._open_folding(name, current).locations()
            if is_merge_on_read
            else [location]
        )
        data_files = self.spark.read.format("binaryFile").load(folders)
        num_files, size_bytes = data_files.agg(count("*"), F.sum("length")).first()
        return {
            "table_name": name,
            "row_count": df.count(),
            "column_count": len(df.columns),
            "format": self.fmt,
            "location": location,
            "num_files": num_files,
            "size_bytes": size_bytes or 0,
        }

    def details(self) -> DataFrame:
        """Return one row of :meth:`detail` metrics per stored table."""
        return create_df(
            self.spark,
            [tuple(self.detail(name).values()) for name in self.table_names()],
            "table_name string, row_count bigint, column_count int, format string, "
            "location string, num_files bigint, size_bytes bigint",
        )

    def superseded_folders(self, name: str) -> list[str]:
        """List a table's superseded folders, which a retention job can delete."""
        folder = self.folder(name)
        current = folder.current()
        superseded = folder.superseded()
        if current and current.tag == _MERGE_ON_READ:
            superseded += self._open_folding(name, current).superseded_folders()
        return superseded

    def discard_own(self, superseded_paths: Collection[str]) -> None:
        """Delete the folders in ``superseded_paths`` that this instance wrote (see ``written``)."""
        for version in self.written:
            if version.path in superseded_paths:
                files.delete_temp_folder(self.spark, version.path)

    def _is_kept_as(self, name: str, tag: str) -> bool:
        """Return whether the table exists, raising if its current version has a different tag."""
        current = self.folder(name).current()
        if current and current.tag != tag:
            raise ValueError(
                f"{name} is kept by another kind of job; drop it or use another name"
            )
        return current is not None

    def _open_folding(self, name: str, version: Version) -> MergeOnReadTable:
        if self._catalog_location(name) != version.path:
            catalog.drop_table(self.spark, self.qualified(name))
        table = MergeOnReadTable(
            self.spark, self.qualified(name), version.path, self.fmt
        )
        table.publish()
        return table

    def _catalog_location(self, name: str) -> str | None:
        """Return the catalog location, if any. Raise if this warehouse does not own the table."""
        folder = self.folder(name)
        if not self.exists(name):
            return None
        location = catalog.get_location(self.spark, self.qualified(name))
        if not location.startswith(f"{folder.path}/"):
            raise ValueError(
                f"{self.qualified(name)} is not this warehouse's: it is at {location}"
            )
        return location

    def _publish(self, name: str, version: Version, df: DataFrame) -> None:
        table = self.qualified(name)
        if self._can_be_repointed(name, df):
            catalog.set_table_location(self.spark, table, version.path)
        else:
            catalog.drop_table(self.spark, table)
            catalog.create_table(self.spark, table, df.schema, self.fmt, version.path)

    def _can_be_repointed(self, name: str, df: DataFrame) -> bool:
        location = self._catalog_location(name)
        return (
            location is not None
            and not location.endswith(_MERGE_ON_READ)
            and self.spark.table(self.qualified(name)).dtypes == df.dtypes
        )
