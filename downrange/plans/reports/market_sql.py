"""DuckDB SQL for the exact market reports."""

from downrange.functions.duckdb_sql import labels, percent
from downrange.plans.facts_sql import LINKED_PAYLOADS, PAYLOAD_PARTY_PAIRS


def _yearly_counts_sql(market: str) -> str:
    return f"""(
        SELECT year, name, count(*) AS n, sum(count(*)) OVER (PARTITION BY year) AS total
        FROM (SELECT year, unnest({labels(f"{market}_json")}) AS name FROM {LINKED_PAYLOADS})
        GROUP BY year, name
    )"""


TOP_CUSTOMERS_BY_YEAR = f"""
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY n DESC, name))::INTEGER AS place,
       name AS customer, n AS payload_count, {percent("n", "total", 1)} AS share_pct
FROM {_yearly_counts_sql("customers")}
QUALIFY place <= 5
"""

MARKET_CONCENTRATION = "\nUNION ALL\n".join(
    f"""SELECT '{market}' AS market, year, count(*) AS label_count, sum(n)::BIGINT AS mentions,
               first(name ORDER BY n DESC, name) AS leader, max(n / total) AS leader_share,
               sum((n / total) ** 2) AS herfindahl
        FROM {_yearly_counts_sql(market)} GROUP BY year"""
    for market in ("manufacturers", "customers", "nationalities")
)

CUSTOMER_MANUFACTURER_PAIRS = f"""
WITH trades AS MATERIALIZED {PAYLOAD_PARTY_PAIRS},
buyers AS (SELECT customer, count(DISTINCT row_id) AS bought FROM trades GROUP BY customer),
makers AS (SELECT manufacturer, count(DISTINCT row_id) AS made FROM trades GROUP BY manufacturer)
SELECT customer, manufacturer, count(*) AS payload_count, count(*) / bought AS confidence,
       count(*) / bought * (SELECT count(DISTINCT row_id) FROM trades) / made AS lift
FROM trades JOIN buyers USING (customer) JOIN makers USING (manufacturer)
GROUP BY customer, manufacturer, bought, made
"""

CUSTOMER_COHORTS = f"""
WITH activity AS (
    SELECT *, min(year) OVER (PARTITION BY customer) AS cohort_year
    FROM (
        SELECT year, unnest({labels("customers_json")}) AS customer
        FROM {LINKED_PAYLOADS} WHERE upcoming = 0 AND year IS NOT NULL
    )
),
cohorts AS (SELECT cohort_year, count(DISTINCT customer) AS cohort_size FROM activity GROUP BY ALL)
SELECT cohort_year, year - cohort_year AS years_since, count(DISTINCT customer) AS active_customers,
       cohort_size, {percent("active_customers", "cohort_size")} AS retention_pct
FROM activity JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, years_since, cohort_size
"""
