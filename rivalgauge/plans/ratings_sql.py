"""DuckDB reference queries for the ratings jobs with default parameters."""

SHARDED_SCAN = """
SELECT table_suffix, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (strftime(date, '%Y%m%d') < left(table_suffix, 8)) AS late_rows
FROM app_ratings
WHERE table_suffix BETWEEN '20230901' AND '20250901'
GROUP BY ALL
"""

KNOWN_SNAPSHOTS = """
known AS (
    SELECT *, date_trunc('month', date)::DATE AS month
    FROM app_ratings
    WHERE date IS NOT NULL AND brand IS NOT NULL AND store IS NOT NULL AND app_id IS NOT NULL
      AND country_code IS NOT NULL
)"""

MONTH_END_SNAPSHOTS = f"""{KNOWN_SNAPSHOTS},
cleaned AS (
    SELECT * REPLACE (
        greatest(one, 0) AS one, greatest(two, 0) AS two, greatest(three, 0) AS three,
        greatest(four, 0) AS four, greatest(five, 0) AS five
    )
    FROM known
),
month_ends AS (
    SELECT *, one + two + three + four + five AS total,
           one + 2 * two + 3 * three + 4 * four + 5 * five AS points
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY brand, store, app_id, country_code, month
        ORDER BY date DESC, table_suffix DESC, five DESC, four DESC, three DESC, two DESC, one DESC
    ) = 1
)"""

RATING_DISTRIBUTION = f"""
WITH {MONTH_END_SNAPSHOTS}
SELECT brand, store, month, count(*) AS listings, sum(total)::BIGINT AS ratings,
       sum(points) / nullif(sum(total), 0) AS stars,
       sum(one + two) / nullif(sum(total), 0) AS low_share,
       sum(five) / nullif(sum(total), 0) AS five_share
FROM month_ends GROUP BY ALL
"""

NEW_RATINGS_PER_MONTH = f"""
WITH {KNOWN_SNAPSHOTS},
kept AS (
    SELECT *, one + two + three + four + five AS total
    FROM known
    WHERE one >= 0 AND two >= 0 AND three >= 0 AND four >= 0 AND five >= 0
    QUALIFY row_number() OVER (
        PARTITION BY brand, store, app_id, country_code, date ORDER BY table_suffix DESC, total DESC
    ) = 1
),
rises AS (
    SELECT brand, month,
           total - lag(total) OVER (PARTITION BY brand, store, app_id, country_code ORDER BY date)
               AS rise
    FROM kept
)
SELECT brand, month, count(*) AS snapshots, sum(greatest(rise, 0))::BIGINT AS new_ratings,
       count(*) FILTER (rise < 0) AS drops
FROM rises GROUP BY ALL
"""
