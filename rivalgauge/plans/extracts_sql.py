"""DuckDB SQL equivalents of the extract jobs with default parameters."""

TRAFFIC_IN_EXTRACT_TYPES = """
SELECT * REPLACE (
    pages_per_visit::DOUBLE AS pages_per_visit, model_version::BIGINT AS model_version,
    make_timestamp(epoch_us(loaded_at))::DATE AS loaded_at
)
FROM traffic_data
"""

TYPED_EXTRACT_EXPORT = f"""
SELECT * REPLACE (if(isnan(bounce_rate), NULL, bounce_rate) AS bounce_rate)
FROM ({TRAFFIC_IN_EXTRACT_TYPES})
"""
