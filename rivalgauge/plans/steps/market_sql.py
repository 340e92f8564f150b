"""DuckDB reference queries for the market share steps with default parameters."""

from rivalgauge.plans.market_sql import (
    CHOSEN_COUNTRIES,
    COMPANY_TOTALS,
    DATED_DOWNLOADS,
    MARKET_SHARE_REPORT,
)

COUNTRY_PERIOD_FILTER = f"""
WITH {DATED_DOWNLOADS}
FROM dated WHERE country IN {CHOSEN_COUNTRIES} AND month BETWEEN '2024-09-01' AND '2025-08-01'
"""

GRAND_TOTAL = (
    f"SELECT country, sum(tt)::BIGINT AS total_tt FROM ({COMPANY_TOTALS}) GROUP BY ALL"
)

WITH_COUNTRY_TOTAL = f"""
SELECT *, sum(tt) OVER (PARTITION BY country)::BIGINT AS total_tt FROM ({COMPANY_TOTALS})
"""

SHARE_OF_TOTAL = (
    f"SELECT *, tt / nullif(total_tt, 0) AS share FROM ({WITH_COUNTRY_TOTAL})"
)

ROUNDED_PERCENT = (
    f"SELECT *, round(share * 100)::BIGINT AS percentage FROM ({SHARE_OF_TOTAL})"
)

COMPANY_RANK = f"SELECT * EXCLUDE (percentage) FROM ({MARKET_SHARE_REPORT})"

SORT_BY_MEASURE = (
    f"{COMPANY_TOTALS} ORDER BY tt DESC NULLS LAST, company NULLS LAST, country"
)

FOCAL_COMPANY = f"FROM ({MARKET_SHARE_REPORT}) WHERE company = 'Ozzilume'"
