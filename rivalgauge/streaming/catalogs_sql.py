"""DuckDB SQL for the expected catalog mirror contents once all input has been processed."""

from rivalgauge.plans.catalogs_sql import PARSED_COPIES

STREAM_CATALOG_MIRROR = f"""
WITH {PARSED_COPIES},
newest AS (SELECT arg_max(copy_id, copy_no) AS copy_id FROM readable GROUP BY workspace_id)
SELECT workspace_id, project, dataset_key, copy_id, caption, federated_name, textscan_name,
       object_id, twb_file
FROM entries JOIN newest USING (copy_id)
"""
