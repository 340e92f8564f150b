"""DuckDB reference queries for the response streams' output after all input is processed."""

from rivalgauge.plans.service_sql import PARSED_RESPONSES
from rivalgauge.plans.traffic_sql import LISTED_DOMAINS

STREAM_COMPANY_TRAFFIC = f"""
WITH {PARSED_RESPONSES}, {LISTED_DOMAINS},
monthly AS (
    SELECT domain, fetched_at, response_id, date_trunc('month', entry_date)::DATE AS month,
           sum(coalesce(value, 0)) AS visits
    FROM entries WHERE sound AND endpoint = 'visits' GROUP BY ALL
),
newest AS (
    SELECT domain, month, last(visits ORDER BY fetched_at, response_id) AS visits
    FROM monthly GROUP BY ALL
)
SELECT company, month, sum(visits) AS visits, count(*) AS domains
FROM newest JOIN listed USING (domain) GROUP BY ALL
"""

STREAM_RESPONSE_PAIRS = """
WITH answered AS (SELECT DISTINCT * FROM api_responses WHERE http_status = 200 AND body IS NOT NULL)
SELECT a.response_id AS audience_id, v.response_id AS visits_id, domain, start_month, end_month,
       greatest(a.fetched_at, v.fetched_at) AS ready_at
FROM answered AS a JOIN answered AS v USING (domain, start_month, end_month)
WHERE a.endpoint = 'audience' AND v.endpoint = 'visits'
  AND abs(epoch_us(a.fetched_at) - epoch_us(v.fetched_at)) <= 600000000
"""

STREAM_FETCH_HEALTH = """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, endpoint,
       count(*) AS calls, count(*) - count(body) AS unanswered,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (body IS NULL OR http_status >= 400) / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
"""
