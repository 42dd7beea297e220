"""Storage checks that exercise a cluster's file system and catalog with full-size tables.

The build relies on these behaviours, so run the checks to validate a new environment.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from scrollgauge import tables
from scrollgauge.operators.cleaning import clean_usage
from scrollgauge.queries.inputs import ARRIVALS, RECORDS, read_input
from scrollgauge.sources.folders import SchemaChangeError, read_folder, replace_folder
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import create_scratch_folder
from scrollgauge.sources.warehouse import Warehouse


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze and silver tables and return the format, location and size of each."""
    warehouse = Warehouse.scratch(spark)
    bronze = warehouse.replace(tables.BRONZE, read_input(spark, data_dir))
    warehouse.replace(tables.SILVER, clean_usage(bronze))
    return warehouse.details()


def table_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table's state after each of five steps to show create and drop are idempotent.

    The steps are: create from the records folder, create from the arrivals folder, drop twice,
    then create from the arrivals folder again.
    """
    warehouse = Warehouse.scratch(spark)
    root = create_scratch_folder(spark)
    for name in (RECORDS, ARRIVALS):
        replace_folder(read_input(spark, data_dir, name), f"{root}/{name}")
    warehouse = Warehouse.open(spark, warehouse.root)

    states = []
    for step, source in enumerate([RECORDS, ARRIVALS, None, None, ARRIVALS], start=1):
        if source:
            warehouse.create_if_absent(
                tables.BRONZE, read_folder(spark, f"{root}/{source}")
            )
        else:
            warehouse.drop(tables.BRONZE)
        if warehouse.exists(tables.BRONZE):
            stored_df = warehouse.read(tables.BRONZE)
            row_count, user_count = stored_df.agg(
                count("*"), count_distinct("user_id")
            ).first()
            states.append((step, True, row_count, len(stored_df.columns), user_count))
        else:
            states.append((step, False, None, None, None))
    return create_df(
        spark,
        states,
        "step int, table_exists boolean, row_count bigint, column_count int, distinct_users bigint",
    )


def schema_guarded_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of a folder and a table after each of four overwrite attempts.

    The attempts write, in order: raw records, cleaned records (rejected because column types
    change), cleaned records with ``overwrite_schema=True``, and the target's own rows with one
    column dropped.
    """
    warehouse = Warehouse.scratch(spark)
    path = create_scratch_folder(spark)
    raw_df = read_input(spark, data_dir)
    cleaned_df = clean_usage(raw_df)

    def run_overwrites(
        write: Callable[..., object], read: Callable[[], DataFrame]
    ) -> Iterator[tuple]:
        def try_overwrite(df: DataFrame, overwrite_schema: bool) -> tuple:
            try:
                write(df, overwrite_schema=overwrite_schema)
                accepted = True
            except SchemaChangeError:
                accepted = False
            stored_df = read()
            row_count, null_count = stored_df.agg(
                count("*"), count_if(isnull("smoking"))
            ).first()
            return (
                accepted,
                row_count,
                len(stored_df.columns),
                dict(stored_df.dtypes)["smoking"],
                null_count,
            )

        yield try_overwrite(raw_df, overwrite_schema=False)
        yield try_overwrite(cleaned_df, overwrite_schema=False)
        yield try_overwrite(cleaned_df, overwrite_schema=True)
        yield try_overwrite(read().drop("profile_note"), overwrite_schema=True)

    name = tables.SILVER
    targets = {
        "folder": run_overwrites(
            partial(replace_folder, path=path), partial(read_folder, spark, path)
        ),
        "table": run_overwrites(
            partial(warehouse.replace, name), partial(warehouse.read, name)
        ),
    }
    return create_df(
        spark,
        [
            (target, step, *state)
            for target, states in targets.items()
            for step, state in enumerate(states, start=1)
        ],
        "target string, step int, accepted boolean, row_count bigint, column_count int, "
        "smoking_type string, smoking_nulls bigint",
    )
