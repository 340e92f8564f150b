"""DuckDB reference queries for the dashboard steps that do not parse CSV or XML."""

from rivalgauge.plans.catalogs_sql import (
    CATALOG_CHANGES,
    CATALOG_PRESENCE,
    REPORT_CALENDAR,
)
from rivalgauge.plans.workbooks_sql import PARSE_REPORT_LABEL

STAMP_DATASET_NAME = f"""
WITH patterns AS (
    SELECT project, entry.filename_pattern AS pattern, coalesce(pattern, 'data_mm_yyyy') AS given,
           [token FOR token IN string_split(given, '_') IF token NOT IN ('mm', 'yyyy')] AS tokens
    FROM (SELECT folder AS project, unnest(queries) AS entry FROM export_manifest)
)
SELECT workspace_id, project, pattern,
       if(contains(given, 'yyyymm'), replace(given, 'yyyymm', stamp),
          concat(stamp, '_', trim(array_to_string(tokens, '_'), '_'))) AS dataset
FROM (SELECT DISTINCT workspace_id, project FROM csv_files)
JOIN ({REPORT_CALENDAR}) USING (workspace_id) JOIN patterns USING (project)
WHERE stamp IS NOT NULL
"""

SHIFT_MONTH = f"""
SELECT doc_id, report_month AS month, (report_month - INTERVAL 1 MONTH)::DATE AS previous_month,
       (report_month + INTERVAL 1 MONTH)::DATE AS data_month,
       (report_month - INTERVAL 24 MONTH)::DATE AS origin_month
FROM ({PARSE_REPORT_LABEL})
"""

ALL_KEYS = f"SELECT workspace_id, project, dataset_key FROM ({CATALOG_PRESENCE})"

COMMON_KEYS = f"{ALL_KEYS} WHERE in_template AND in_current"

DISTINCT_PAIRS = f"""
SELECT workspace_id, project, twb_file, old_value, new_value, ord AS first_ord
FROM ({CATALOG_CHANGES}) WHERE first_seen
"""
