"""DuckDB SQL for the dashboard metrics."""

from scrollgauge.queries import inputs_sql as sql

_KPI_AGGREGATES = f"""count(DISTINCT user_id) AS total_users, {sql.HIGH_USERS} AS high_risk_users,
    avg(avg_daily_minutes) AS avg_daily_minutes"""

HEADLINE_KPIS = f"SELECT {_KPI_AGGREGATES} FROM {sql.TIERED}"

RISK_DISTRIBUTION = f"""
SELECT addiction_risk_level, count(*) AS summaries, count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT user_id) AS total_users
FROM {sql.TIERED} GROUP BY addiction_risk_level
"""

HIGH_RISK_WATCH_TIME = f"""
SELECT count(*) AS summaries, avg(avg_daily_minutes) AS avg_daily_minutes,
    avg(avg_reels_time) AS avg_reels_time, avg(avg_feed_time) AS avg_feed_time
FROM {sql.TIERED} WHERE {sql.IS_HIGH}
"""

RISK_BY_AGE = f"""
SELECT {sql.AGE_BAND} AS age_band, count(*) AS summaries, {sql.HIGH_ROWS} AS high_summaries,
    high_summaries / summaries AS high_rate
FROM {sql.TIERED} GROUP BY age_band
"""

TOP_ENGAGED_USERS = f"""
SELECT (row_number() OVER (
    ORDER BY engagement_score DESC NULLS LAST,
        user_id NULLS LAST, country NULLS LAST, age NULLS LAST, gender NULLS LAST
))::INTEGER AS position, *
FROM {sql.SUMMARIES}
QUALIFY position <= 10
"""

DASHBOARD_CUBE = f"""
SELECT grouping(country, age_band, gender, addiction_risk_level)::INTEGER AS rolled_up,
    country, age_band, gender, addiction_risk_level, count(*) AS summaries, {_KPI_AGGREGATES}
FROM (SELECT *, {sql.AGE_BAND} AS age_band FROM {sql.TIERED})
GROUP BY CUBE (country, age_band, gender, addiction_risk_level)
HAVING count(*) > 0
"""
