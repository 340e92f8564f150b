"""DuckDB reference queries for the traffic API jobs with default parameters."""

from rivalgauge.plans.traffic_sql import GROWTH_RATE_EXPR, LISTED_DOMAINS


def json_member(json: str, key: str) -> str:
    """Build SQL that extracts the last value for a JSON object key, or JSON null if absent."""
    position = f"list_position(list_reverse(json_keys({json})), {key})"
    return (
        f"coalesce(list_reverse(json_extract({json}, '$.*'))[{position}], 'null'::JSON)"
    )


_ARRAY = json_member("parsed", "if(endpoint = 'visits', 'visits', 'data')")
_DATE = json_member("entry", "'date'")
_DEDUP_DATA = json_member("entry", "'dedup_data'")
_METRIC_VALUE = json_member(
    "holder", "if(endpoint = 'visits', 'visits', 'total_deduplicated_audience')"
)

PARSED_RESPONSES = f"""
bodies AS (
    SELECT *, TRY_CAST(body AS JSON) AS parsed, {_ARRAY} AS items
    FROM (SELECT DISTINCT * FROM api_responses WHERE endpoint IN ('visits', 'audience'))
),
elements AS (
    SELECT response_id, endpoint, unnest(json_extract(items, '$[*]')) AS entry,
           generate_subscripts(json_extract(items, '$[*]'), 1)::INT AS entry_no
    FROM bodies
),
fields AS (
    SELECT response_id, entry_no, {_DATE} ->> '$' AS day,
           if(endpoint = 'visits', entry, {_DEDUP_DATA}) AS holder, {_METRIC_VALUE} AS figure,
           json_type(entry) IN ('OBJECT', 'NULL') AND json_type(holder) IN ('OBJECT', 'NULL')
               AND json_type(figure) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AS in_shape,
           TRY_CAST(regexp_extract(day, '^[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?$') AS DATE)
               AS entry_date,
           TRY_CAST(figure AS DOUBLE) AS value
    FROM elements
),
verdicts AS (
    SELECT response_id, bool_and(in_shape) AS in_shape, count(entry_date) < count(*) AS bad_date
    FROM fields GROUP BY ALL
),
responses AS (
    SELECT response_id, domain, endpoint, start_month, end_month, fetched_at,
           CASE WHEN body IS NULL THEN 'fetch_failed'
                WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT'
                  OR json_type(items) NOT IN ('ARRAY', 'NULL') OR NOT in_shape THEN 'bad_json'
                WHEN bad_date THEN 'bad_date'
                WHEN bad_date IS NULL THEN 'no_data' END AS reason,
           coalesce(reason = 'no_data', true) AS sound
    FROM bodies LEFT JOIN verdicts USING (response_id)
),
entries AS (
    SELECT responses.*, entry_no, entry_date, value
    FROM responses JOIN fields USING (response_id)
    WHERE reason IS DISTINCT FROM 'bad_json'
),
last_entries AS (
    FROM entries WHERE sound
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY response_id, entry_date)
)"""

LATEST_RESPONSES = f"""{PARSED_RESPONSES}, {LISTED_DOMAINS},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY domain, endpoint) AS attempts
    FROM responses
    WHERE start_month = '2025-07' AND end_month = '2025-09'
    QUALIFY row_number() OVER (
        PARTITION BY domain, endpoint ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
accepted AS (
    FROM entries JOIN listed USING (domain)
    WHERE sound AND response_id IN (SELECT response_id FROM latest)
)"""

COMPANY_TRAFFIC_REPORT = f"""
WITH {LATEST_RESPONSES},
monthly AS (
    SELECT strftime(entry_date, '%Y-%m') AS month, company, sum(coalesce(value, 0)) AS figure
    FROM accepted WHERE endpoint = 'visits' GROUP BY ALL
)
SELECT month, company, figure AS total_visit, figure AS unique_visit, {GROWTH_RATE_EXPR} AS growth
FROM (SELECT *, lag(figure) OVER (PARTITION BY company ORDER BY month) AS previous FROM monthly)
"""

ALIGNED_AUDIENCE = f"""
WITH {LATEST_RESPONSES}
SELECT company, listed.domain, a.entry_date, coalesce(a.value, 0) AS audience,
       coalesce(v.value, 0) AS visits
FROM listed
JOIN latest AS la ON la.domain = listed.domain AND la.endpoint = 'audience' AND la.sound
JOIN latest AS lv ON lv.domain = listed.domain AND lv.endpoint = 'visits' AND lv.sound
JOIN last_entries AS a ON a.response_id = la.response_id
LEFT JOIN last_entries AS v ON v.response_id = lv.response_id AND v.entry_date = a.entry_date
"""

AUDIENCE_VISITS_REPORT = f"""
WITH monthly AS (
    SELECT strftime(entry_date, '%Y-%m') AS month, company, sum(audience) AS figure,
           sum(visits) AS total_visits
    FROM ({ALIGNED_AUDIENCE}) GROUP BY ALL
)
SELECT month, company, figure AS deduplicated_audience, total_visits, {GROWTH_RATE_EXPR} AS growth
FROM (SELECT *, lag(figure) OVER (PARTITION BY company ORDER BY month) AS previous FROM monthly)
"""

DOMAIN_AUDIENCE_REPORT = f"""
WITH {LATEST_RESPONSES}
SELECT company, domain, strftime(entry_date, '%d/%m/%Y') AS date,
       trunc(coalesce(value, 0))::BIGINT AS dedup_audience
FROM accepted WHERE endpoint = 'audience'
"""

API_REJECTS = f"""
WITH {LATEST_RESPONSES},
judged AS (
    SELECT company, domain, endpoint, if(response_id IS NULL, 'no_response', reason) AS reason,
           coalesce(attempts, 0) AS attempts, response_id
    FROM (SELECT *, unnest(['visits', 'audience']) AS endpoint FROM listed)
    LEFT JOIN latest USING (domain, endpoint)
)
SELECT company, domain, endpoint, reason, reason <> 'no_data' AS rejected, attempts, response_id
FROM judged WHERE reason IS NOT NULL
"""

FLATTEN_PAYLOADS = f"""
WITH {PARSED_RESPONSES}
SELECT response_id, entry_no, domain, endpoint, entry_date, coalesce(value, 0) AS value FROM entries
"""

TRAFFIC_HISTORY_MERGE = f"""
WITH {PARSED_RESPONSES}
SELECT domain, endpoint, entry_date, coalesce(value, 0) AS value, response_id, fetched_at
FROM last_entries
QUALIFY row_number() OVER (
    PARTITION BY domain, endpoint, entry_date ORDER BY fetched_at DESC, response_id DESC
) = 1
"""
