"""DuckDB SQL for the headline reports."""

from downrange.functions.duckdb_sql import labels, percent
from downrange.plans.facts_sql import COMPLETED_LAUNCHES, OUTCOME_AGGREGATES

FAILURE_RATE_BY_YEAR = f"SELECT year, {OUTCOME_AGGREGATES} FROM {COMPLETED_LAUNCHES} GROUP BY year ORDER BY year NULLS FIRST"

OVERALL_FAILURE_RATE = f"SELECT {OUTCOME_AGGREGATES} FROM {COMPLETED_LAUNCHES}"

AVG_DAYS_BETWEEN_REUSES = f"""
SELECT {percent("sum(gap)", "count(gap) * 86400 * 100")} AS average_days_between_flights
FROM (
    SELECT lead(date_unix::HUGEINT) OVER (PARTITION BY core_id ORDER BY date_unix)
           - date_unix AS gap
    FROM launch_cores JOIN launches ON launches.id = launch_id
)
"""


def _ranking_sql(role: str) -> str:
    return f"""
        SELECT {role}, count(*) AS payload_count
        FROM (SELECT unnest({labels(f"{role}s_json")}) AS {role} FROM payloads)
        GROUP BY {role} ORDER BY payload_count DESC, {role}
    """


def _shares_sql(role: str) -> str:
    return f"""
        SELECT IF(place > 8, 'other', name) AS {role}, sum(mentions)::BIGINT AS payload_count,
               {percent("sum(mentions)", "max(total)", 1)} AS share_pct, place > 8 AS is_other
        FROM (
            SELECT *, row_number() OVER (ORDER BY mentions DESC, name) AS place,
                   sum(mentions) OVER () AS total
            FROM ({_ranking_sql(role)}) counts (name, mentions)
        )
        GROUP BY ALL
    """


TOP_MANUFACTURERS = _ranking_sql("manufacturer")
TOP_CUSTOMERS = _ranking_sql("customer")
MANUFACTURER_SHARE = _shares_sql("manufacturer")
CUSTOMER_SHARE = _shares_sql("customer")

REPORT_RUN = f"""
SELECT 'failure_rate' AS report, year::VARCHAR AS label, failure_rate_pct AS value
FROM ({FAILURE_RATE_BY_YEAR})
UNION ALL SELECT 'core_reuse', NULL, * FROM ({AVG_DAYS_BETWEEN_REUSES})
UNION ALL SELECT 'manufacturers', * FROM ({TOP_MANUFACTURERS} LIMIT 25)
UNION ALL SELECT 'customers', * FROM ({TOP_CUSTOMERS} LIMIT 25)
"""
