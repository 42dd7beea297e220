"""DuckDB SQL for the country and region reports."""

from scrollgauge.queries import inputs_sql as sql

COUNTRY_RISK_RANKING = f"""
SELECT (row_number() OVER (
    ORDER BY high_risk_percentage DESC NULLS LAST, country NULLS LAST))::INTEGER AS position, *
FROM {sql.country_report(sql.TIERED, sql.HIGH_USERS)}
"""

COUNTRY_CONCENTRATION = f"""
SELECT *, high_summaries / summaries AS high_rate,
    high_summaries / sum(high_summaries) OVER () AS share_of_high,
    high_rate / (sum(high_summaries) OVER () / sum(summaries) OVER ()) AS rate_ratio
FROM (
    SELECT country, count(*) AS summaries, {sql.HIGH_ROWS} AS high_summaries
    FROM {sql.TIERED} GROUP BY country)
"""

REGION_RISK = f"""
SELECT *, high_summaries / nullif(summaries, 0) AS high_rate,
    high_rate / (sum(high_summaries) OVER () / sum(summaries) OVER ()) AS rate_ratio
FROM (
    SELECT region_name, count(addiction_risk_level) AS summaries,
        {sql.HIGH_ROWS} AS high_summaries, count(DISTINCT user_id) AS total_users
    FROM {sql.TIERED} FULL JOIN country_regions USING (country) GROUP BY region_name)
"""

COUNTRY_RELATIVE_TIERS = f"""
SELECT *, {sql.tier_from_percentile("country_percentile")} AS country_tier
FROM (
    SELECT {sql.KEYS}, engagement_score, addiction_risk_level,
        percent_rank() OVER (PARTITION BY country ORDER BY engagement_score DESC NULLS LAST)
            AS country_percentile
    FROM {sql.TIERED})
"""

MINOR_WATCHLIST = f"""
SELECT country,
    (row_number() OVER (
        PARTITION BY country ORDER BY engagement_score DESC NULLS LAST, user_id
    ))::INTEGER AS position,
    user_id, engagement_score, count(*) OVER (PARTITION BY country) AS country_candidates
FROM (
    SELECT country, user_id, max(engagement_score) AS engagement_score
    FROM {sql.TIERED} WHERE {sql.IS_HIGH} AND user_id IS NOT NULL AND age < 18 GROUP BY ALL)
QUALIFY position <= 20
"""
