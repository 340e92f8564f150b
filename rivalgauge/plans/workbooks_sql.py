"""DuckDB reference queries for the workbook jobs that do not parse XML."""

CLASSIFY_REPORT = """
SELECT doc_id, workspace_id,
       CASE WHEN label ILIKE '%ecommerce%' THEN 'ecommerce'
            WHEN label ILIKE '%brands%' THEN 'key_brands'
            WHEN label ILIKE '%market share%' THEN 'market_share' ELSE 'unknown' END AS project,
       '[' || project || '] ' || label AS filed_label
FROM workbooks WHERE left(label, 1) <> '['
"""

PARSE_REPORT_LABEL = r"""
WITH found AS (
    SELECT doc_id, label, if(left(label, 1) = '[', strpos(label, ']'), 0) AS bracket,
           try_strptime(regexp_extract(label, '[0-9]{4}-[0-9]{2}'), '%Y-%m')::DATE AS report_month
    FROM workbooks
)
SELECT doc_id, if(bracket > 2, label[2:bracket - 1], NULL) AS project,
       if(bracket > 0, regexp_replace(label[bracket + 1:], '^[\s\pZ]+', ''), label) AS title,
       report_month, strftime(report_month + INTERVAL 1 MONTH, '%Y%m') AS data_stamp
FROM found
"""

WORKBOOK_LINEAGE = """
WITH RECURSIVE paths(doc_id, path) AS (
    SELECT doc_id, [doc_id] FROM workbooks
    WHERE copied_from IS NULL OR copied_from NOT IN (SELECT doc_id FROM workbooks)
    UNION ALL
    SELECT child.doc_id, list_append(path, child.doc_id)
    FROM paths JOIN workbooks AS child ON child.copied_from = paths.doc_id
),
passed AS (
    SELECT doc_id, count(*) - 1 AS descendants
    FROM (SELECT unnest(path) AS doc_id FROM paths) GROUP BY ALL
)
SELECT doc_id, path[1] AS root_id, (len(path) - 1)::INT AS depth, descendants
FROM workbooks LEFT JOIN paths USING (doc_id) LEFT JOIN passed USING (doc_id)
"""
