"""DuckDB reference queries for the jobs that replace identifiers in workbooks."""

from rivalgauge.plans.catalogs_sql import CHANGED_IDENTIFIERS

WORKBOOK_RULES = f"""{CHANGED_IDENTIFIERS},
rules AS (
    SELECT doc_id, changes.*
    FROM changes JOIN workbooks USING (workspace_id)
    WHERE file_name = twb_file AND starts_with(label, '[' || project || ']')
)"""


def _match_count_sql(search_expr: str) -> str:
    return f"if({search_expr} = '', 0, coalesce(len(string_split(xml, {search_expr})) - 1, 0))"


def _replaced(order: str) -> str:
    return f"""
WITH RECURSIVE {WORKBOOK_RULES},
pairs AS (
    SELECT doc_id, old_value, new_value,
           row_number() OVER (PARTITION BY doc_id ORDER BY {order}) AS step
    FROM rules WHERE old_value <> '' GROUP BY doc_id, old_value, new_value
),
steps(doc_id, step, hits, idle_rules, xml) AS (
    SELECT doc_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, xml FROM workbooks
    UNION ALL
    SELECT pairs.doc_id, pairs.step, hits + {_match_count_sql("old_value")},
           idle_rules + ({_match_count_sql("old_value")} = 0)::INT, replace(xml, old_value, new_value)
    FROM steps JOIN pairs ON pairs.doc_id = steps.doc_id AND pairs.step = steps.step + 1
)
FROM steps QUALIFY step = max(step) OVER (PARTITION BY doc_id)
"""


WORKBOOK_REPOINT = f"""
SELECT doc_id, step AS rules, hits, xml
FROM ({_replaced("length(old_value) DESC, old_value, new_value")})
"""

BULK_REPLACE = f"""
SELECT doc_id, hits, idle_rules, xml
FROM ({_replaced("min((dataset_key, field_no))")}) WHERE step > 0
"""

REPLACE_AUDIT = f"""
WITH {WORKBOOK_RULES},
counted AS (
    SELECT doc_id, dataset_key, field, old_value, new_value,
           {_match_count_sql("old_value")} AS hits_old, {_match_count_sql("new_value")} AS hits_new
    FROM rules JOIN workbooks USING (doc_id)
)
SELECT *, sum(hits_old) OVER (PARTITION BY doc_id)::BIGINT AS total_hits FROM counted
"""
