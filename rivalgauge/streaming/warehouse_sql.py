"""DuckDB reference queries for the warehouse streams' output after all input is processed."""

from rivalgauge.plans.exports_sql import LONG_RATINGS
from rivalgauge.plans.market_sql import MONTHLY_DOWNLOADS

STREAM_RATINGS_EXPORT = f"""
SELECT table_suffix, rating, count(*) AS row_count, count(*) - count(total_count) AS null_counts,
       coalesce(sum(total_count), 0)::BIGINT AS total_count
FROM ({LONG_RATINGS})
WHERE table_suffix >= '20230901' AND left(table_suffix, 1) BETWEEN '0' AND '9'
GROUP BY ALL
"""

STREAM_LATEST_RATINGS = """
SELECT store, app_id, country_code, date, brand, one, two, three, four, five, table_suffix
FROM app_ratings
WHERE date IS NOT NULL AND store IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store, app_id, country_code
    ORDER BY date DESC, table_suffix DESC, five DESC NULLS LAST, four DESC NULLS LAST,
             three DESC NULLS LAST, two DESC NULLS LAST, one DESC NULLS LAST, brand DESC NULLS LAST
) = 1
"""

STREAM_MARKET_SHARE = f"""
WITH {MONTHLY_DOWNLOADS}
SELECT *, downloads / nullif(sum(downloads) OVER (PARTITION BY country, month), 0) AS share
FROM monthly
"""
