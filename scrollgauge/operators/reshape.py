"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending ``source_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column for ``select`` that explodes each input row into ``rows``."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def aggregate_each(
    df: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    name_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each column with ``agg_fn``, returning one row per ``by`` group and column.

    Each row has the column's name in ``name_col`` and the fields of the struct from ``agg_fn``.
    All columns are aggregated in a single pass, and only the result is unpivoted.
    """
    structs = (
        struct(lit(c).alias(name_col), agg_fn(c).alias("figures")) for c in columns
    )
    wide_df = df.groupBy(*by).agg(array(*structs).alias("columns"))
    return wide_df.select(*by, inline("columns")).select(*by, name_col, "figures.*")
