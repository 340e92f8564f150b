"""DuckDB reference queries for the web traffic jobs, using their default parameters."""

LISTED_DOMAINS = """
listed AS (
    SELECT DISTINCT company, domain
    FROM (SELECT company, unnest(domains) AS domain FROM company_domains)
    WHERE domain IS NOT NULL
)"""

GROWTH_RATE_EXPR = """
CASE WHEN previous IS NULL OR (previous = 0 AND figure = 0) THEN 0
     WHEN previous = 0 THEN sign(figure) * 'inf'::DOUBLE
     ELSE figure / previous - 1 END"""

PARAMETERIZED_QUERY = """
SELECT company, count(*) AS row_count, coalesce(sum(visits), 0)::BIGINT AS visits,
       min(month) AS first_month, max(month) AS last_month
FROM traffic_data
WHERE country = 'Dor''Maleth' AND month BETWEEN '2023-09-01' AND '2025-09-01'
GROUP BY ALL
"""

ATTRIBUTE_DOMAINS = f"""
WITH {LISTED_DOMAINS}
SELECT date_trunc('month', month)::DATE AS month, listed.company,
       coalesce(sum(visits), 0)::BIGINT AS visits, count(DISTINCT domain) AS domains
FROM traffic_data JOIN listed USING (domain)
WHERE month IS NOT NULL
GROUP BY ALL
"""

RECENT_MONTHS = """
SELECT span, company, count(*) AS row_count, coalesce(sum(visits), 0)::BIGINT AS visits
FROM (VALUES (1, DATE '2025-09-01'), (2, DATE '2025-08-01'), (3, DATE '2025-07-01')) AS s(span, day)
JOIN traffic_data ON month BETWEEN day AND '2025-09-30'
GROUP BY ALL
"""

MONTH_OVER_MONTH_GROWTH = f"""
WITH monthly AS (
    SELECT company, country, date_trunc('month', month)::DATE AS month,
           coalesce(sum(visits), 0)::BIGINT AS figure
    FROM traffic_data
    WHERE company IS NOT NULL AND country IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(month) OVER series AS previous_month, lag(figure) OVER series AS previous
    FROM monthly WINDOW series AS (PARTITION BY company, country ORDER BY month)
)
SELECT company, country, month, figure AS visits, previous_month, {GROWTH_RATE_EXPR} AS growth
FROM paired
"""

YEAR_OVER_YEAR_TRAFFIC = """
WITH monthly AS (
    SELECT company, date_trunc('month', month)::DATE AS month, sum(visits)::BIGINT AS visits
    FROM traffic_data WHERE company IS NOT NULL AND visits IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT company,
           unnest(generate_series(DATE '2022-09-01', DATE '2025-09-01', INTERVAL 1 MONTH))::DATE
               AS month
    FROM (SELECT DISTINCT company FROM monthly WHERE month BETWEEN '2023-09-01' AND '2025-09-01')
),
filled AS (
    SELECT company, month, visits, avg(visits) OVER (series ROWS 2 PRECEDING) AS mean_3m,
           lag(visits, 12) OVER series AS visits_last_year
    FROM calendar LEFT JOIN monthly USING (company, month)
    WINDOW series AS (PARTITION BY company ORDER BY month)
)
SELECT *, visits / nullif(visits_last_year, 0) - 1 AS yearly_growth
FROM filled WHERE month >= '2023-09-01'
"""

GROWTH_DRIVERS = """
WITH moves AS (
    SELECT company, domain, country,
           (coalesce(sum(visits) FILTER (month >= '2025-09-01'), 0)
            - coalesce(sum(visits) FILTER (month < '2025-09-01'), 0))::BIGINT AS change
    FROM traffic_data
    WHERE company IS NOT NULL AND domain IS NOT NULL AND country IS NOT NULL
      AND month BETWEEN '2025-08-01' AND '2025-09-30'
    GROUP BY ALL
)
SELECT company,
       row_number() OVER (PARTITION BY company ORDER BY abs(change) DESC, domain, country)::INT
           AS rank,
       domain, country, change, sum(change) OVER (PARTITION BY company)::BIGINT AS company_change,
       change / nullif(company_change, 0) AS contribution
FROM moves
QUALIFY rank <= 3 AND change <> 0
"""

COMPANY_GROUPS = f"""
WITH RECURSIVE {LISTED_DOMAINS},
links AS (
    SELECT DISTINCT a.company AS here, b.company AS there FROM listed a JOIN listed b USING (domain)
),
reached(company, other) AS (
    SELECT company, company FROM company_domains
    UNION
    SELECT company, there FROM reached JOIN links ON other = here
),
members AS (SELECT company, min(other) AS group_name FROM reached GROUP BY ALL),
listers AS (SELECT domain, count(*) AS listers FROM listed GROUP BY ALL),
sizes AS (
    SELECT group_name, count(DISTINCT company) AS group_size,
           count(DISTINCT domain) AS group_domains,
           count(DISTINCT domain) FILTER (listers > 1) AS shared_domains
    FROM members LEFT JOIN listed USING (company) LEFT JOIN listers USING (domain)
    GROUP BY ALL
)
FROM members JOIN sizes USING (group_name)
"""
