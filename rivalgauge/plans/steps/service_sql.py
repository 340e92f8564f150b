"""DuckDB reference queries for the traffic API steps with default parameters."""

from rivalgauge.plans.service_sql import (
    ALIGNED_AUDIENCE,
    FLATTEN_PAYLOADS,
    PARSED_RESPONSES,
)

FLATTEN_VISITS = f"""
SELECT response_id, entry_no, domain, entry_date, value AS visits
FROM ({FLATTEN_PAYLOADS}) WHERE endpoint = 'visits'
"""

FLATTEN_AUDIENCE = f"""
SELECT response_id, entry_no, domain, entry_date, value AS audience
FROM ({FLATTEN_PAYLOADS}) WHERE endpoint = 'audience'
"""

TRUNCATE_MEASURE = (
    f"SELECT *, trunc(audience)::BIGINT AS people FROM ({FLATTEN_AUDIENCE})"
)

DEDUPLICATE_KEEP_LAST = f"""
WITH {PARSED_RESPONSES}
SELECT domain, endpoint, entry_date, value, response_id, fetched_at FROM last_entries
"""

ALIGN_AUDIENCE_VISITS = ALIGNED_AUDIENCE
