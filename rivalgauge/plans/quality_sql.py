"""DuckDB SQL equivalents of the data quality checks with default parameters."""

from rivalgauge.plans.service_sql import PARSED_RESPONSES


def _quality_issues_sql(
    table: str, company: str, bad_period: str, measures: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) FILTER (coalesce({company}, '') = '') AS no_company,
       count(*) FILTER ({company} LIKE ' %' OR {company} LIKE '% ') AS padded_company,
       count(*) FILTER ({bad_period}) AS bad_period,
       count(*) FILTER (list_count([{measures}]) < len([{measures}])) AS null_measure,
       count(*) FILTER (list_min([{measures}]) < 0) AS negative_measure
FROM {table}
"""


_BAD_MONTH_TEXT = (
    "month IS NULL OR NOT regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])')"
)

INPUT_QUALITY_REPORT = "UNION ALL".join(
    [
        _quality_issues_sql(
            "app_ratings", "brand", "date IS NULL", "one, two, three, four, five"
        ),
        _quality_issues_sql("app_downloads", "company", _BAD_MONTH_TEXT, "downloads"),
        _quality_issues_sql(
            "traffic_data", "company", "month IS NULL OR day(month) <> 1", "visits"
        ),
    ]
)

MONTHLY_SERIES = """
monthly AS (
    SELECT domain, country, date_trunc('month', month)::DATE AS month, sum(visits)::BIGINT AS visits
    FROM traffic_data
    WHERE domain IS NOT NULL AND country IS NOT NULL AND month IS NOT NULL AND visits IS NOT NULL
    GROUP BY ALL
)"""

TRAFFIC_GAPS = f"""
WITH {MONTHLY_SERIES}
SELECT domain, country, (month + INTERVAL 1 MONTH)::DATE AS gap_start,
       (lead(month) OVER series - INTERVAL 1 MONTH)::DATE AS gap_end,
       date_diff('month', month, gap_end)::INT AS missing_months,
       visits AS visits_before, lead(visits) OVER series AS visits_after
FROM monthly
WINDOW series AS (PARTITION BY domain, country ORDER BY month)
QUALIFY missing_months > 0
"""

TRAFFIC_ANOMALIES = f"""
WITH {MONTHLY_SERIES},
judged AS (
    SELECT now.*, median(earlier.visits) AS baseline
    FROM monthly AS now JOIN monthly AS earlier USING (domain, country)
    WHERE date_diff('month', earlier.month, now.month) BETWEEN 1 AND 12 AND now.month < '2025-10-01'
    GROUP BY ALL
    HAVING count(*) >= 6 AND baseline > 0
)
SELECT *, visits / baseline AS ratio, if(visits > baseline, 'spike', 'drop') AS kind
FROM judged WHERE visits > 3 * baseline OR 3 * visits < baseline
"""

TRAFFIC_REVISIONS = f"""
WITH {PARSED_RESPONSES}
SELECT domain, entry_date, count(*) AS versions,
       first(value ORDER BY fetched_at, response_id) AS first_visits,
       last(value ORDER BY fetched_at, response_id) AS last_visits,
       last_visits / nullif(first_visits, 0) - 1 AS revision
FROM last_entries
WHERE endpoint = 'visits' AND value IS NOT NULL
GROUP BY domain, entry_date
HAVING first_visits <> last_visits
"""

API_WAREHOUSE_RECONCILIATION = f"""
WITH {PARSED_RESPONSES},
latest_sound AS (
    SELECT last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM responses
    WHERE sound AND endpoint = 'visits' AND start_month = '2025-07' AND end_month = '2025-09'
    GROUP BY domain
),
api AS (
    SELECT domain, date_trunc('month', entry_date)::DATE AS month,
           sum(coalesce(value, 0)) AS api_visits
    FROM entries JOIN latest_sound USING (response_id) GROUP BY ALL
),
warehouse AS (
    SELECT domain, date_trunc('month', month)::DATE AS month,
           sum(visits)::BIGINT AS warehouse_visits
    FROM traffic_data WHERE domain IS NOT NULL AND visits IS NOT NULL GROUP BY ALL
)
SELECT domain, month, api_visits, warehouse_visits,
       CASE WHEN warehouse.domain IS NULL THEN 'api_only'
            WHEN api.domain IS NULL THEN 'warehouse_only' ELSE 'both' END AS status,
       api_visits / nullif(warehouse_visits, 0) AS ratio
FROM api FULL JOIN warehouse USING (domain, month)
WHERE month BETWEEN '2025-07-01' AND '2025-09-01'
"""
