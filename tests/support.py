"""Test helpers for comparing results against reference SQL and each other."""

import math
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).to_table(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (2, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (2, value)


def is_same(left, right) -> bool:
    """Check equality within floating-point tolerance, treating NaN as equal to NaN."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(is_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert is_same(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the SQL result."""

    def get_column_types(table):
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_same_rows(actual, expected)


def to_local_path(location: str) -> Path:
    """Convert a location URI to a local file system path."""
    return Path(urlparse(location).path)


def count_parquet_rows(location: str) -> int:
    """Count rows in all Parquet files under a local directory, including superseded data."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in to_local_path(location).rglob("*.parquet")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def compute_pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) / 2 + 0.5))
