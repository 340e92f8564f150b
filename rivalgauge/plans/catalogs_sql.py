"""DuckDB reference queries for the catalog jobs with their default parameters."""

from rivalgauge.plans.service_sql import json_member

REPORT_CALENDAR = """
WITH stamps AS (
    SELECT workspace_id,
           max(left(file_name, 6)) FILTER (
               project = 'market_share' AND regexp_matches(file_name, '^[0-9]{4}(0[1-9]|1[0-2])')
           ) AS stamp,
           (strptime(stamp, '%Y%m') - INTERVAL 1 MONTH)::DATE AS window_end
    FROM csv_files GROUP BY workspace_id
)
SELECT workspace_id, stamp, strftime(window_end, '%Y-%m') AS report_month,
       strftime(window_end - INTERVAL 2 MONTH, '%Y-%m,')
           || strftime(window_end - INTERVAL 1 MONTH, '%Y-%m,') || report_month AS recent_months,
       (window_end - INTERVAL 24 MONTH)::DATE AS window_start, window_end,
       strftime(window_start, '#%Y-%m-%d 00:00:00#') AS major_origin
FROM stamps
"""

PARSE_DATASET_NAME = """
SELECT workspace_id, project, dataset_key,
       if(regexp_matches(caption, '^[0-9]{6}_'), left(caption, 6), NULL) AS stamp,
       if(stamp IS NULL, caption, substr(caption, 8)) AS name,
       length(replace(caption, '.csv', '')) > length(dataset_key) + 7 AS has_suffix
FROM template_catalog
"""

CATALOG_PRESENCE = """
SELECT workspace_id, project, dataset_key, t.dataset_key IS NOT NULL AS in_template,
       c.dataset_key IS NOT NULL AS in_current
FROM template_catalog AS t FULL JOIN current_catalog AS c USING (workspace_id, project, dataset_key)
"""

CATALOG_DIFF = """
SELECT workspace_id, project, dataset_key, 'missing' AS side, caption
FROM template_catalog ANTI JOIN current_catalog USING (workspace_id, project, dataset_key)
UNION ALL
SELECT workspace_id, project, dataset_key, 'extra', caption
FROM current_catalog ANTI JOIN template_catalog USING (workspace_id, project, dataset_key)
"""

CATALOG_MATCH_SUMMARY = f"""
WITH projects AS (
    SELECT workspace_id, project,
           CASE WHEN bool_or(in_template) AND bool_or(in_current) THEN 'both'
                WHEN bool_or(in_template) THEN 'template_only' ELSE 'current_only' END AS presence,
           coalesce(string_agg(dataset_key, ',' ORDER BY dataset_key) FILTER (NOT in_current), '')
               AS missing_keys,
           coalesce(string_agg(dataset_key, ',' ORDER BY dataset_key) FILTER (NOT in_template), '')
               AS extra_keys,
           bool_and(in_template AND in_current) AS project_match
    FROM ({CATALOG_PRESENCE}) GROUP BY ALL
)
SELECT *, bool_and(project_match) OVER (PARTITION BY workspace_id) AS all_match FROM projects
"""

RECONCILE_ACTIONS = f"""
WITH projects AS ({CATALOG_MATCH_SUMMARY})
SELECT workspace_id, project, dataset_key,
       if(side = 'missing', 'add_dataset', 'remove_dataset') AS action
FROM ({CATALOG_DIFF}) JOIN projects USING (workspace_id, project) WHERE presence = 'both'
UNION ALL
SELECT workspace_id, project, NULL, if(presence = 'template_only', 'add_project', 'remove_project')
FROM projects WHERE presence <> 'both'
"""

CHANGED_IDENTIFIERS = """
changes AS (
    FROM (
        SELECT workspace_id, project, dataset_key, twb_file, unnest([1, 2, 3, 4]) AS field_no,
               unnest(['caption', 'federated_name', 'textscan_name', 'object_id']) AS field,
               unnest([t.caption, t.federated_name, t.textscan_name, t.object_id]) AS old_value,
               unnest([c.caption, c.federated_name, c.textscan_name, c.object_id]) AS new_value
        FROM template_catalog AS t
        JOIN current_catalog AS c USING (workspace_id, project, dataset_key)
    )
    WHERE old_value <> new_value
)"""

CATALOG_CHANGES = f"""
WITH {CHANGED_IDENTIFIERS}
SELECT workspace_id, project, dataset_key, field, twb_file,
       row_number() OVER (
           PARTITION BY workspace_id, project, twb_file ORDER BY dataset_key, field_no
       )::INT AS ord,
       old_value, new_value,
       row_number() OVER (
           PARTITION BY workspace_id, project, twb_file, old_value, new_value
           ORDER BY dataset_key, field_no
       ) = 1 AS first_seen
FROM changes WHERE twb_file <> ''
"""

_FIELDS = ("caption", "federated_name", "textscan_name", "object_id", "twb_file")
_RAW_FIELDS = ", ".join(json_member("entry", f"'{name}'") for name in _FIELDS)

PARSED_COPIES = f"""
bodies AS (SELECT *, TRY_CAST(body AS JSON) AS parsed FROM catalog_files),
projects AS (
    SELECT copy_id, project, {json_member("parsed", "project")} AS datasets
    FROM (SELECT copy_id, parsed, unnest(list_distinct(json_keys(parsed))) AS project FROM bodies)
),
raw_entries AS (
    SELECT copy_id, project, dataset_key, {json_member("datasets", "dataset_key")} AS entry,
           [{_RAW_FIELDS}] AS raw
    FROM (SELECT *, unnest(list_distinct(json_keys(datasets))) AS dataset_key FROM projects)
),
readable AS (
    SELECT copy_id, workspace_id, saved_at,
           row_number() OVER (PARTITION BY workspace_id ORDER BY saved_at, copy_id) AS copy_no
    FROM bodies
    WHERE json_type(parsed) = 'OBJECT'
      AND copy_id NOT IN (SELECT copy_id FROM projects WHERE json_type(datasets) <> 'OBJECT')
      AND copy_id NOT IN (
          SELECT copy_id FROM (SELECT copy_id, entry, unnest(raw) AS field FROM raw_entries)
          WHERE json_type(entry) <> 'OBJECT' OR json_type(field) NOT IN ('VARCHAR', 'NULL')
      )
),
entries AS (
    SELECT readable.*, project, dataset_key, raw[1] ->> '$' AS caption,
           raw[2] ->> '$' AS federated_name, raw[3] ->> '$' AS textscan_name,
           raw[4] ->> '$' AS object_id, raw[5] ->> '$' AS twb_file
    FROM readable JOIN raw_entries USING (copy_id)
)"""

CATALOG_SCAN = f"""
WITH {PARSED_COPIES}
SELECT copy_id, readable.workspace_id, project, dataset_key, {", ".join(_FIELDS)}
FROM readable JOIN projects USING (copy_id) LEFT JOIN entries USING (copy_id, project)
"""

CATALOG_UPSERT = f"""
WITH {PARSED_COPIES},
judged AS (
    SELECT entries.*, stored.dataset_key IS NULL AS is_new, stored.object_id AS stored_id,
           regexp_extract(entries.caption, '^([0-9]{{6}})_', 1) AS stamp,
           regexp_extract(stored.caption, '^([0-9]{{6}})_', 1) AS stored_stamp
    FROM entries LEFT JOIN template_catalog AS stored USING (workspace_id, project, dataset_key)
),
winners AS (
    SELECT workspace_id, project, dataset_key, {", ".join(_FIELDS)},
           if(is_new, 'inserted', 'replaced') AS action
    FROM judged
    WHERE coalesce(stamp, '') = '' OR coalesce(stored_stamp, '') = '' OR stamp > stored_stamp
       OR stamp = stored_stamp AND (
           length(replace(caption, '.csv', '')) > length(dataset_key) + 7
           OR coalesce(stored_id, '') = ''
       )
    QUALIFY copy_no = max(copy_no) OVER (PARTITION BY workspace_id, project, dataset_key)
)
FROM winners
UNION ALL
SELECT *, 'kept' FROM template_catalog ANTI JOIN winners USING (workspace_id, project, dataset_key)
"""

CATALOG_HISTORY = f"""
WITH {PARSED_COPIES},
islands AS (
    SELECT workspace_id, project, dataset_key, caption, federated_name, textscan_name, object_id,
           copy_no, saved_at,
           copy_no - row_number() OVER (
               PARTITION BY workspace_id, project, dataset_key, caption, federated_name,
                            textscan_name, object_id
               ORDER BY copy_no
           ) AS island
    FROM entries
),
runs AS (
    SELECT * EXCLUDE (copy_no, saved_at), min(saved_at) AS valid_from, max(copy_no) + 1 AS next_no
    FROM islands GROUP BY ALL
)
SELECT runs.workspace_id, project, dataset_key,
       row_number() OVER (
           PARTITION BY runs.workspace_id, project, dataset_key ORDER BY next_no
       )::INT AS version,
       caption, federated_name, textscan_name, object_id, valid_from, saved_at AS valid_to
FROM runs LEFT JOIN readable ON readable.workspace_id = runs.workspace_id AND copy_no = next_no
"""
