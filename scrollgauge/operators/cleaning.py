"""Cleaning of raw usage records. Values are replaced, but rows are never dropped."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, rint, when
from pyspark.sql.types import StructType

from scrollgauge.functions.cleaning import (
    FALSE_VALUES,
    TRUE_VALUES,
    parse_flag,
    normalize_category,
    null_if_out_of_range,
)
from scrollgauge.functions.csv_text import parse_field
from scrollgauge.schema import (
    CATEGORY_COLUMNS,
    DAILY_MINUTES,
    FLAG_COLUMNS,
    USAGE_SCHEMA,
)

# Valid (min, max) range for each checked numeric column; None means unbounded.
PLAUSIBLE_RANGES = {
    "age": (13, 90),
    "body_mass_index": (10, 60),
    "sleep_hours_per_night": (0, 16),
    "exercise_hours_per_week": (0, 40),
    DAILY_MINUTES: (None, 1440),
}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for flag, categorical and range-checked columns."""

    flags: tuple[str, ...] = FLAG_COLUMNS
    categories: tuple[str, ...] = CATEGORY_COLUMNS
    ranges: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=PLAUSIBLE_RANGES.copy
    )
    yes_words: tuple[str, ...] = TRUE_VALUES
    no_words: tuple[str, ...] = FALSE_VALUES

    @property
    def attributes(self) -> tuple[str, ...]:
        """The flag and categorical columns, which are ingested as strings."""
        return (*self.flags, *self.categories)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns that have a rule."""
        return (*self.attributes, *self.ranges)

    def cleaned(self, column: str, raw: Column | None = None) -> Column:
        """Apply a column's cleaning rule to that column, or to ``raw`` if given."""
        raw = col(column) if raw is None else raw
        if column in self.flags:
            return parse_flag(raw, self.yes_words, self.no_words)
        if column in self.categories:
            return normalize_category(raw)
        if column in self.ranges:
            return null_if_out_of_range(raw, *self.ranges[column])
        return raw


DEFAULT_RULES = CleaningRules()


def restore_types(records: DataFrame, schema: StructType = USAGE_SCHEMA) -> DataFrame:
    """Parse string columns to their numeric or date types in ``schema``.

    Invalid values become null. Schema inference falls back to string for a whole column if a
    single value fails to parse.
    """
    string_cols = {name for name, dtype in records.dtypes if dtype == "string"}
    dtypes = {column.name: column.dataType.simpleString() for column in schema}
    mistyped = (
        name
        for name, dtype in dtypes.items()
        if name in string_cols and dtype != "string"
    )
    return records.withColumns({c: parse_field(col(c), dtypes[c]) for c in mistyped})


def cast_by_position(records: DataFrame, schema: StructType) -> list[Column]:
    """Return expressions that cast and rename the columns of ``records`` to ``schema`` by position.

    Used for tables with inferred column names and types. Invalid or missing values become null.
    Doubles with no fractional part are accepted as integers.
    """
    cast_cols = []
    for position, target_field in enumerate(schema):
        target_type = target_field.dataType.simpleString()
        value = lit(None)
        if position < len(records.columns):
            name, source_type = records.dtypes[position]
            value = col(f"`{name.replace('`', '``')}`")
            if source_type == "double" and target_type in ("int", "bigint"):
                value = when(value == rint(value), value.try_cast("decimal(20)"))
        cast_cols.append(
            parse_field(value.cast("string"), target_type).alias(target_field.name)
        )
    return cast_cols


def clean_usage(records: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply every rule in one projection; other columns pass through. Supports streaming."""
    return records.withColumns(
        {column: rules.cleaned(column) for column in rules.columns}
    )


def clean_columns(
    records: DataFrame, columns: Iterable[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Select only ``columns``, cleaned as in :func:`clean_usage`."""
    return records.select(*(rules.cleaned(column).alias(column) for column in columns))


def with_ingestion_timestamp(
    records: DataFrame, ts: datetime | None = None
) -> DataFrame:
    """Add ``ingestion_ts``, set to ``ts`` or else the start time of the write or micro-batch."""
    return records.withColumn(
        "ingestion_ts", current_timestamp() if ts is None else lit(ts)
    )
