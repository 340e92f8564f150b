"""DuckDB SQL equivalents of the market share jobs with default parameters."""

from rivalgauge.plans.ratings_sql import MONTH_END_SNAPSHOTS

DATED_DOWNLOADS = """
dated AS (
    SELECT * REPLACE (TRY_CAST(left(month, 7) || '-01' AS DATE) AS month)
    FROM app_downloads
    WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])')
),
figures AS (
    FROM dated WHERE country IS NOT NULL AND company IS NOT NULL AND downloads IS NOT NULL
)"""

MONTHLY_DOWNLOADS = f"""{DATED_DOWNLOADS},
monthly AS (
    SELECT country, month, company, sum(downloads)::BIGINT AS downloads
    FROM figures WHERE company_type IN ('Meta', 'OTA') GROUP BY ALL
)"""

CHOSEN_COUNTRIES = """(
    'Avrenia', 'Dor''Maleth', 'North Ansk', 'Belquoria', 'Zhurmand', 'São Quirel', 'Kethrava',
    'Pell Atoll', 'Isle of Vrenn', 'Ulmerre', 'Cindral'
)"""

COMPANY_TOTALS = f"""
WITH {DATED_DOWNLOADS}
SELECT country, company, sum(downloads)::BIGINT AS tt
FROM dated
WHERE country IS NOT NULL AND company_type IN ('Meta', 'OTA')
  AND month BETWEEN '2024-09-01' AND '2025-08-01'
GROUP BY ALL
"""

MARKET_SHARE_REPORT = f"""
SELECT *,
       round(tt::DOUBLE / nullif(sum(tt) OVER (PARTITION BY country), 0) * 100)::BIGINT
           AS percentage,
       row_number() OVER (PARTITION BY country ORDER BY tt DESC NULLS LAST, company NULLS LAST)::INT
           AS rank
FROM ({COMPANY_TOTALS})
"""

FOCAL_COMPANY_BENCHMARK = f"""
FROM ({MARKET_SHARE_REPORT}) WHERE company = 'Ozzilume' AND country IN {CHOSEN_COUNTRIES}
"""

ROLLING_MARKET_SHARE = f"""
WITH {MONTHLY_DOWNLOADS},
periods AS (
    SELECT report_month::DATE AS report_month, country, company, sum(downloads)::BIGINT AS downloads
    FROM generate_series(DATE '2023-09-01', DATE '2025-09-01', INTERVAL 1 MONTH) AS r(report_month)
    JOIN monthly ON month BETWEEN report_month - INTERVAL 11 MONTH AND report_month
    GROUP BY ALL
)
SELECT *,
       downloads / nullif(sum(downloads) OVER market, 0) AS share,
       row_number() OVER (market ORDER BY downloads DESC, company)::INT AS rank
FROM periods
WINDOW market AS (PARTITION BY report_month, country)
"""

RANKED_MONTHS = f"""{MONTHLY_DOWNLOADS},
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY country, month ORDER BY downloads DESC, company)::INT
               AS rank
    FROM monthly
)"""

RANK_MOVEMENT = f"""
WITH {RANKED_MONTHS}
SELECT now.*, earlier.rank AS previous_rank, earlier.rank - now.rank AS places_gained
FROM ranked AS now
LEFT JOIN ranked AS earlier
       ON earlier.country = now.country AND earlier.company = now.company
      AND earlier.month = now.month - INTERVAL 1 MONTH
WHERE now.rank <= 10
"""

SEGMENT_SHARE_COMPARISON = f"""
WITH {DATED_DOWNLOADS},
segmented AS (
    SELECT 'marketplace' AS segment, * FROM figures WHERE company_type = 'Meta'
    UNION ALL
    SELECT 'online_travel', * FROM figures WHERE company_type IN ('Meta', 'OTA')
),
totals AS (
    SELECT segment, country, company, sum(downloads)::BIGINT AS downloads
    FROM segmented
    WHERE month BETWEEN '2024-09-01' AND '2025-08-01'
    GROUP BY segment, company, ROLLUP (country)
)
SELECT *,
       downloads / nullif(sum(downloads) OVER market, 0) AS share,
       row_number() OVER (market ORDER BY downloads DESC, company)::INT AS rank
FROM totals
WINDOW market AS (PARTITION BY segment, country)
"""

MARKET_CONCENTRATION = f"""
WITH {RANKED_MONTHS},
shares AS (
    SELECT *, downloads / sum(downloads) OVER (PARTITION BY country, month) AS share
    FROM ranked WHERE downloads > 0
)
SELECT country, month, count(*) AS companies, sum(share * share) AS hhi,
       sum(share) FILTER (rank <= 3) AS top3_share, min(company) FILTER (rank = 1) AS leader
FROM shares GROUP BY ALL
"""

APP_VERSUS_WEB_SHARE = f"""
WITH {MONTHLY_DOWNLOADS},
apps AS (
    SELECT country, company, sum(downloads)::BIGINT AS downloads
    FROM monthly WHERE month BETWEEN '2025-07-01' AND '2025-09-01' GROUP BY ALL
),
web AS (
    SELECT country, company, sum(visits)::BIGINT AS visits
    FROM traffic_data
    WHERE country IS NOT NULL AND company IS NOT NULL AND visits IS NOT NULL
      AND company_type IN ('Meta', 'OTA') AND month BETWEEN '2025-07-01' AND '2025-09-30'
    GROUP BY ALL
)
SELECT country, company, downloads, visits,
       downloads / nullif(sum(downloads) OVER (PARTITION BY country), 0) AS download_share,
       visits / nullif(sum(visits) OVER (PARTITION BY country), 0) AS visit_share
FROM apps FULL JOIN web USING (country, company)
"""

COMPETITOR_SCORECARD = f"""
WITH {DATED_DOWNLOADS}, {MONTH_END_SNAPSHOTS},
apps AS (
    SELECT company,
           sum(downloads) FILTER (month = '2025-09-01')::BIGINT AS now,
           sum(downloads) FILTER (month = '2025-08-01') AS earlier
    FROM dated GROUP BY ALL
),
web AS (
    SELECT company,
           sum(visits) FILTER (date_trunc('month', month) = '2025-09-01')::BIGINT AS now,
           sum(visits) FILTER (date_trunc('month', month) = '2025-08-01') AS earlier
    FROM traffic_data GROUP BY ALL
),
rated AS (
    SELECT brand AS company, sum(total)::BIGINT AS ratings, sum(points) AS points
    FROM month_ends WHERE month = '2025-09-01' GROUP BY ALL
)
SELECT company,
       apps.now AS downloads, apps.now / nullif(apps.earlier, 0) - 1 AS download_growth,
       web.now AS visits, web.now / nullif(web.earlier, 0) - 1 AS visit_growth,
       coalesce(ratings, 0) AS ratings, points / nullif(rated.ratings, 0) AS stars
FROM (SELECT DISTINCT company FROM company_domains)
LEFT JOIN apps USING (company) LEFT JOIN web USING (company) LEFT JOIN rated USING (company)
"""
