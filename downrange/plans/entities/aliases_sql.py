"""DuckDB reference query for label pairs at edit distance 1."""

from downrange.functions.duckdb_sql import labels

LABEL_ALIAS_CANDIDATES = f"""
WITH counts AS (
    SELECT name, count(*) AS mentions
    FROM (
        SELECT unnest({labels("customers_json")} || {labels("manufacturers_json")}) AS name
        FROM payloads
    )
    GROUP BY name
),
holes AS (
    SELECT name, mentions, name[:place - 1] AS head, name[place + 1:] AS tail
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM counts)
),
pairs AS (
    SELECT a.name AS one, b.name AS other
    FROM holes a JOIN holes b USING (head, tail) WHERE a.name <> b.name
    UNION SELECT a.name, b.name FROM holes a JOIN counts b ON b.name = a.head || a.tail
)
SELECT DISTINCT a.name AS label_a, b.name AS label_b, a.mentions AS count_a, b.mentions AS count_b
FROM pairs
JOIN counts a ON a.name = least(one, other)
JOIN counts b ON b.name = greatest(one, other)
"""
