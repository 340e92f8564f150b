"""DuckDB reference queries for the exact summary jobs with default parameters."""

APPROX_MARKET_LEADERS = """
WITH companies AS (
    SELECT country, company, sum(visits)::BIGINT AS visits
    FROM traffic_data
    WHERE country IS NOT NULL AND company IS NOT NULL AND visits > 0
      AND month BETWEEN '2023-09-01' AND '2025-09-01'
    GROUP BY ALL
)
SELECT country, company, sum(visits) OVER (PARTITION BY country)::BIGINT AS country_visits, visits,
       visits / country_visits AS share
FROM companies QUALIFY share >= 0.01
"""
