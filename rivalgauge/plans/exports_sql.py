"""DuckDB SQL equivalents of the export jobs with default parameters."""

TABLE_EXTRACT = """
SELECT * REPLACE (
    nullif(company_type, '') AS company_type, nullif(company, '') AS company,
    nullif(domain, '') AS domain, nullif(country, '') AS country, nullif(note, '') AS note
)
FROM traffic_data
"""

CSV_EXPORT = """
SELECT nullif(d.store, '') AS store, nullif(d.country, '') AS country,
       nullif(d.company, '') AS company, sum(downloads)::BIGINT AS downloads
FROM app_downloads AS d
GROUP BY d.store, d.country, d.company
"""

LINE_CHART_EXPORT = "SELECT * FROM traffic_data WHERE month >= '2019-11-01'"

LONG_RATINGS = """
SELECT date, store, app_id, country_code, brand, table_suffix,
       unnest(['One', 'Two', 'Three', 'Four', 'Five']) AS rating,
       unnest([one, two, three, four, five]) AS total_count
FROM app_ratings
"""

APP_RATINGS_REPORT = f"""
SELECT * EXCLUDE (table_suffix) FROM ({LONG_RATINGS})
WHERE table_suffix BETWEEN '20230901' AND '20250901'
"""

WEB_TRAFFIC_REPORT = """
SELECT * FROM traffic_data
WHERE company IN (SELECT company FROM company_domains)
  AND company_type IN ('Meta', 'OTA') AND month BETWEEN '2023-09-01' AND '2025-09-01'
"""
