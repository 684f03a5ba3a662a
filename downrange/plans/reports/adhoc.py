"""Ad hoc SQL queries over the five stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downrange.jobs import job
from downrange.schemas import STORED_TABLES
from downrange.sources.tables import read_table

# Pre-aggregate payloads by launch and orbit so a large rideshare adds only a few rows to the join.
CARGO_ON_REUSED_CORES = """
WITH cargo AS (
    SELECT launch_id, orbit, count(*) AS payload_count, sum(mass_kg) AS mass_kg
    FROM payloads
    GROUP BY launch_id, orbit
)
SELECT r.company, cargo.orbit,
       sum(cargo.payload_count) AS payload_count, sum(cargo.mass_kg) AS mass_kg
FROM launches l
JOIN rockets r ON r.id = l.rocket AND r.active = 1
LEFT SEMI JOIN launch_dates d ON d.launch_id = l.date_key AND d.date_precision = 'hour'
LEFT SEMI JOIN (SELECT DISTINCT launch_id FROM launch_cores WHERE reused = 1) c
    ON c.launch_id = l.id
JOIN cargo ON cargo.launch_id = l.id
GROUP BY r.company, cargo.orbit
"""


@job
def run_sql(
    spark: SparkSession, folder: str, statement: str = CARGO_ON_REUSED_CORES
) -> DataFrame:
    """Run a Spark SQL statement with the five tables registered by name as temporary views.

    The default statement totals payload count and mass by rocket company and orbit, for
    launches with an active rocket, a reused core and hour-level date precision.
    """
    for table in STORED_TABLES:
        read_table(spark, folder, table).createOrReplaceTempView(table.name)
    return spark.sql(statement)
