"""DuckDB SQL for the silver and gold tables."""

from scrollgauge.queries import inputs_sql as sql

_FIRST_TYPE_MISMATCH = " ".join(
    f"WHEN fields[{i}] IS NOT NULL AND ({sql.cast_field(f'fields[{i}]', data_type)}) IS NULL "
    f"THEN '{name}'"
    for i, (name, data_type) in enumerate(sql.CSV_COLUMNS.items(), start=1)
)

MALFORMED_LINES = rf"""
WITH judged AS (
    SELECT *, CASE {_FIRST_TYPE_MISMATCH} END AS unfit,
        CASE
            WHEN len([f FOR f IN raw
                IF f[1] = '"' AND NOT regexp_matches(f, '^"([^"\\]|\\.)*"')]) > 0
                THEN 'broken_quoting'
            WHEN len(fields) < 25 THEN 'too_few_fields'
            WHEN len(fields) > 25 THEN 'too_many_fields'
            WHEN unfit IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM {sql.split_lines("usage_csv_lines")} WHERE line_no <> 1)
SELECT file_id, line_no, line_text, reason, if(reason = 'bad_value', unfit, NULL) AS bad_column
FROM judged WHERE reason IS NOT NULL
"""

CLEAN_RECORDS = f"SELECT * FROM {sql.cleaned('usage_records')}"

USER_SUMMARIES = f"SELECT * FROM {sql.SUMMARIES}"

RISK_SEGMENTATION = f"SELECT * FROM {sql.TIERED}"

ENRICHED_USERS = f"SELECT * FROM {sql.enriched(sql.SUMMARIES)}"

COUNTRY_ENGAGEMENT = f"""
SELECT * FROM {sql.country_report(sql.enriched(sql.SUMMARIES), sql.HIGH_ROWS)}
"""

ARRIVAL_SEGMENTATION = (
    f"SELECT * FROM {sql.segmented(sql.summarized('usage_arrivals'))}"
)
