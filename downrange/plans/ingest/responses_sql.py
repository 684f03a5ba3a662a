"""DuckDB SQL for extracting records from endpoint responses."""

from downrange.functions.duckdb_sql import items, text

SCAN_JSON_ARRAY = f"""
SELECT response_id, pos, feed, {text("id")} AS record_id, {text("name")} AS record_name, doc
FROM (
    SELECT response_id, feed, coalesce(unnest(docs)::VARCHAR, 'null') AS doc,
           generate_subscripts(docs, 1)::INTEGER - 1 AS pos
    FROM (SELECT *, {items("body")} AS docs FROM feed_responses WHERE http_status < 400)
)
"""
