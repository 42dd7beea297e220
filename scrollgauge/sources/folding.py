"""Merge-on-read tables: updates are appended, and a view merges them at query time.

Users are spread across all of a table's files, so in-place updates would rewrite the whole table.
Instead, each update writes only its own rows as a new *part*, without reading existing data. Parts
are compacted once the newer ones together have at least as many rows as an older one. This keeps
the part count low, and a large part is rewritten only after as many rows have been appended.

Each append or compaction commits a small, numbered manifest of the active parts under ``notes/``,
then updates the view in a single statement. No directory listing is needed, so the cost of an
update does not grow with the table's history.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.sources import catalog, files
from scrollgauge.sources.folders import validate_tag, conform_to_schema

# Minimum number of parts worth compacting.
FOLD_PARTS = 8

_ALL_ROWS = "SELECT * FROM {rows}"


@dataclass(frozen=True)
class Folding:
    """Merge strategy for appended rows, defined by two SQL templates over ``{rows}``.

    ``combine`` merges rows with the same ``keys`` and must give the same result whether applied in
    one pass or incrementally. ``show`` projects the merged rows into the view's output.
    """

    keys: Sequence[str]
    combine: str = _ALL_ROWS
    show: str = _ALL_ROWS

    @classmethod
    def latest(cls, keys: Sequence[str], order: Sequence[str]) -> "Folding":
        """Build a strategy that keeps the latest row per key, ordered by ``order``."""
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {' DESC, '.join(order)} DESC"
        ranked_sql = f"SELECT *, row_number() OVER ({window}) AS _age FROM {{rows}}"
        return cls(keys, f"SELECT * EXCEPT (_age) FROM ({ranked_sql}) WHERE _age = 1")

    @classmethod
    def sums(
        cls, keys: Sequence[str], columns: Sequence[str], select_exprs: Sequence[str]
    ) -> "Folding":
        """Build a strategy that sums non-key ``columns`` per key and projects ``select_exprs``."""
        agg_exprs = ", ".join(c if c in keys else f"sum({c}) AS {c}" for c in columns)
        merge_sql = f"SELECT {agg_exprs} FROM {{rows}} GROUP BY {', '.join(keys)}"
        return cls(
            keys, merge_sql, f"SELECT {', '.join([*keys, *select_exprs])} FROM {{rows}}"
        )

    def combined(self, rows: DataFrame) -> DataFrame:
        """Apply the ``combine`` query to a DataFrame."""
        return rows.sparkSession.sql(self.combine, rows=rows)


class MergeOnReadTable:
    """A table with one writer, from :meth:`scrollgauge.sources.warehouse.Warehouse.folding`.

    Its ``location`` holds an empty file with the columns of the appended rows.
    """

    def __init__(self, spark: SparkSession, view: str, location: str, fmt: str):
        self.spark = spark
        self.view = view
        self.location = location
        self.fmt = fmt
        self._number = self._last_note_number()
        self._note = json.loads(files.read_text(spark, self._note_path(self._number)))

    @staticmethod
    def set_up(empty_df: DataFrame, folding: Folding, location: str, fmt: str) -> None:
        """Initialize a table in a new folder with the schema of ``empty_df``."""
        empty_df.write.save(f"{location}/columns", fmt)
        manifest = {"folding": vars(folding), "parts": [], "tag": None}
        files.publish_text(
            empty_df.sparkSession, f"{location}/notes/0.json", json.dumps(manifest)
        )

    @property
    def folding(self) -> Folding:
        """The table's current merge strategy."""
        return Folding(**self._note["folding"])

    def use(self, folding: Folding) -> None:
        """Set the merge strategy, committing a new manifest only if it has changed."""
        if json.dumps(vars(folding)) != json.dumps(self._note["folding"]):
            self._commit(folding=vars(folding))

    def has_update(self, tag: str) -> bool:
        """Return whether the update with ``tag`` (e.g. a delivery or micro-batch ID) is committed."""
        return tag == self._note["tag"] or files.exists(self.spark, self._tag_path(tag))

    def append(self, rows: DataFrame, tag: str) -> bool:
        """Append rows idempotently, returning False if ``tag`` was already committed."""
        is_new = not self.has_update(tag)
        if is_new:
            rows = conform_to_schema(rows, self.spark.sql(self._union([])))
            new_parts = self._write(rows.sortWithinPartitions(*self.folding.keys))
            # The manifest records only the latest tag; each earlier tag needs a marker file.
            if (last_tag := self._note["tag"]) and not files.exists(
                self.spark, self._tag_path(last_tag)
            ):
                files.write_text(self.spark, self._tag_path(last_tag))
            self._commit(parts=self._note["parts"] + new_parts, tag=tag)
        self._fold_if_due()
        return is_new

    def publish(self) -> None:
        """Update the view to match the latest manifest, which another session may have written."""
        merge_sql = self.folding.combine.format(
            rows=f"({self._union(self._note['parts'])})"
        )
        view_sql = self.folding.show.format(rows=f"({merge_sql})")
        catalog.point_view(self.spark, self.view, self.location, view_sql)

    def locations(self) -> list[str]:
        """Return the paths of the active parts."""
        return [f"{self.location}/{folder}" for folder, _ in self._note["parts"]]

    def superseded_folders(self) -> list[str]:
        """Return the paths of parts that are empty, uncommitted or replaced by compaction."""
        part_paths = files.list_descending(self.spark, f"{self.location}/parts/*")
        return sorted(set(part_paths) - set(self.locations()))

    def _fold_if_due(self) -> None:
        parts = self._note["parts"]
        keys = self.folding.keys
        for start in range(len(parts) - FOLD_PARTS + 1):
            oldest_count, *newer_counts = (row_count for _, row_count in parts[start:])
            if oldest_count <= sum(newer_counts):
                # Range-partition by key so readers can use file statistics for data skipping.
                df = self.spark.sql(self._union(parts[start:])).repartitionByRange(
                    *keys
                )
                compacted_parts = self._write(
                    self.folding.combined(df).sortWithinPartitions(*keys)
                )
                self._commit(parts=parts[:start] + compacted_parts)
                return

    def _union(self, parts: list) -> str:
        folders = [folder for folder, _ in parts] or ["columns"]
        escaped_location = self.location.replace("`", "``")
        return f"SELECT * FROM {self.fmt}.`{escaped_location}/{{{','.join(folders)}}}`"

    def _write(self, rows: DataFrame) -> list:
        """Write a new part and return ``[[folder, row_count]]``, or ``[]`` if it is empty."""
        folder = f"parts/{self._number + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.save(f"{self.location}/{folder}", self.fmt)
        row_count = self.spark.read.load(
            f"{self.location}/{folder}", self.fmt, rows.schema
        ).count()
        return [[folder, row_count]] if row_count else []

    def _commit(self, **changes) -> None:
        manifest = {**self._note, **changes}
        files.publish_text(
            self.spark, self._note_path(self._number + 1), json.dumps(manifest)
        )
        self._number, self._note = self._number + 1, manifest
        self.publish()

    def _last_note_number(self) -> int:
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._note_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )

    def _note_path(self, version: int) -> str:
        return f"{self.location}/notes/{version}.json"

    def _tag_path(self, tag: str) -> str:
        return f"{self.location}/tags/{validate_tag(tag)}.done"
