"""DuckDB reference queries for the traffic and ratings steps with default parameters."""

from rivalgauge.plans.exports_sql import (
    APP_RATINGS_REPORT,
    LINE_CHART_EXPORT,
    LONG_RATINGS,
)
from rivalgauge.plans.extracts_sql import TRAFFIC_IN_EXTRACT_TYPES

FILTER_SINCE_MONTH = LINE_CHART_EXPORT

TRAILING_WINDOW = "FROM traffic_data WHERE month BETWEEN '2023-09-01' AND '2025-09-01'"

FILTER_BY_SEGMENT = """
FROM traffic_data SEMI JOIN company_domains USING (company) WHERE company_type IN ('Meta', 'OTA')
"""

MONTHLY_ROLLUP = """
SELECT company, date_trunc('month', month)::DATE AS month,
       coalesce(sum(visits), 0)::BIGINT AS visits
FROM traffic_data WHERE company IS NOT NULL AND month IS NOT NULL GROUP BY ALL
"""

NORMALIZE_TYPES = TRAFFIC_IN_EXTRACT_TYPES

NAN_TO_NULL = """
SELECT * REPLACE (if(isnan(bounce_rate), NULL, bounce_rate) AS bounce_rate) FROM traffic_data
"""

PROJECT_COLUMNS = """
SELECT date, store, app_id, country_code, brand, one AS total_count, '1' AS rating FROM app_ratings
"""

UNPIVOT_RATINGS = LONG_RATINGS

SUM_BY_RATING_LABEL = """
SELECT table_suffix, unnest(['1', '2', '3', '4', '5']) AS rating,
       unnest([sum(one), sum(two), sum(three), sum(four), sum(five)])::BIGINT AS total_count,
       unnest(['One', 'Two', 'Three', 'Four', 'Five']) AS label
FROM app_ratings GROUP BY table_suffix
"""

SORT_BY_KEYS = (
    f"{APP_RATINGS_REPORT} ORDER BY date NULLS FIRST, brand NULLS FIRST, rating"
)

REFORMAT_DATE = """
SELECT date, count(*) AS row_count, strftime(date, '%Y-%m') AS month,
       strftime(date, '%d/%m/%Y') AS day_first, strftime(date, '%Y%m') AS stamp,
       strftime(date, '%Y%m%d') AS shard
FROM app_ratings WHERE date IS NOT NULL GROUP BY date
"""
