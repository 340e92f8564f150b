"""DuckDB SQL equivalent of `download_trend` with its default parameters."""

from rivalgauge.plans.market_sql import DATED_DOWNLOADS

DOWNLOAD_TREND = f"""
WITH {DATED_DOWNLOADS},
monthly AS (
    SELECT company, country, date_diff('month', DATE '2025-09-01', month) AS time,
           sum(downloads) AS total
    FROM figures WHERE month BETWEEN '2023-09-01' AND '2025-09-01'
    GROUP BY ALL HAVING total > 0
)
SELECT company, country, count(*) AS months, exp(regr_slope(ln(total), time)) AS monthly_factor,
       exp(regr_intercept(ln(total), time)) AS fitted_downloads
FROM monthly GROUP BY ALL HAVING months >= 6
"""
