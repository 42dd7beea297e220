"""DuckDB SQL for the expected results of the storage checks."""

from scrollgauge.queries import inputs_sql as sql


def _column_count(table: str) -> str:
    return f"(SELECT count(*)::INTEGER FROM (DESCRIBE {table}))"


def _table_stats(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, count(*) AS row_count, {_column_count(table)} AS column_count,
        count(DISTINCT user_id) AS distinct_users
    FROM {table}"""


STATES_AFTER_CREATE_AND_DROP = f"""
SELECT step, source IS NOT NULL AS table_exists, row_count, column_count, distinct_users
FROM (
    VALUES (1, 'usage_records'), (2, 'usage_records'), (3, NULL), (4, NULL), (5, 'usage_arrivals')
) steps(step, source)
LEFT JOIN ({_table_stats("usage_records")} UNION ALL {_table_stats("usage_arrivals")}) USING (source)
"""

_COLUMN_COUNT = _column_count("usage_records")

STATES_AFTER_OVERWRITES = f"""
WITH steps AS (
    SELECT unnest([1, 2, 3, 4]) AS step, count(*) AS row_count, count(smoking) AS raw_values,
        count({sql.clean_value("smoking")}) AS clean_values
    FROM usage_records)
SELECT unnest(['folder', 'table']) AS target, step, step <> 2 AS accepted, row_count,
    {_COLUMN_COUNT} - (step = 4)::INTEGER AS column_count,
    if(step <= 2, 'string', 'boolean') AS smoking_type,
    row_count - if(step <= 2, raw_values, clean_values) AS smoking_nulls
FROM steps
"""
