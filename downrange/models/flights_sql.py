"""DuckDB SQL for the launch forecast."""

FORECAST_LAUNCH_CADENCE = """
WITH flown AS (
    SELECT launchpad, year * 12 + month - 1 AS number FROM launches
    WHERE upcoming = 0 AND launchpad IS NOT NULL
      AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
),
calendar AS (
    SELECT launchpad,
           unnest((SELECT generate_series(min(number), max(number)) FROM flown)) AS number
    FROM (SELECT DISTINCT launchpad FROM flown)
),
history AS (
    SELECT launchpad, number, count(flown.number) AS launches
    FROM calendar LEFT JOIN flown USING (launchpad, number) GROUP BY ALL
),
lines AS (
    SELECT launchpad, avg(launches) AS level, avg(number) AS middle,
           IF(count(*) > 1, regr_slope(launches, number), 0) AS slope,
           unnest(generate_series(max(number) + 1, max(number) + 12)) AS ahead
    FROM history GROUP BY launchpad
)
SELECT launchpad, (ahead // 12)::INTEGER AS year, (ahead % 12 + 1)::INTEGER AS month,
       greatest(level + slope * (ahead - middle), 0) AS expected_launches
FROM lines
"""
