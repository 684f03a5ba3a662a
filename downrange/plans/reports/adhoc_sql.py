"""DuckDB SQL for the default ad hoc statement."""

RUN_SQL = """
SELECT r.company, p.orbit, count(*) AS payload_count, sum(p.mass_kg) AS mass_kg
FROM payloads p
JOIN launches l ON l.id = p.launch_id
JOIN rockets r ON r.id = l.rocket
JOIN launch_dates d ON d.launch_id = l.date_key
WHERE r.active = 1 AND d.date_precision = 'hour'
  AND EXISTS (FROM launch_cores c WHERE c.launch_id = l.id AND c.reused = 1)
GROUP BY ALL
"""
