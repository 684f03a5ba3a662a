"""Data quality checks on the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions import alias_columns
from downrange.functions.dates import epoch_seconds
from downrange.functions.json_text import as_integer, elements, is_well_formed
from downrange.jobs import job
from downrange.operators import union_all
from downrange.operators.ordered import RunningSum
from downrange.plans.facts import (
    KG_PER_POUND,
    add_core_window_columns,
    core_flights,
    join_launch_dates,
)
from downrange.schemas import (
    LAUNCH_CORES,
    LAUNCH_DATES,
    LAUNCHES,
    PAYLOADS,
    ROCKETS,
    STORED_TABLES,
    Table,
)
from downrange.sizing import repartition_for_parallelism
from downrange.sources.tables import read_table

# (child table, foreign key column, parent table, parent key column)
_FOREIGN_KEYS = (
    (LAUNCH_CORES, "launch_id", LAUNCHES, "id"),
    (PAYLOADS, "launch_id", LAUNCHES, "id"),
    (LAUNCH_DATES, "launch_id", LAUNCHES, "id"),
    (LAUNCHES, "date_key", LAUNCH_DATES, "launch_id"),
    (LAUNCHES, "rocket", ROCKETS, "id"),
)

_JSON_STATES = ("null", "malformed", "wrong_kind", "empty", "filled")


@job
def check_flag_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Count the zeros, ones, nulls and invalid values in each stored flag column."""

    def build_conditions(flag: Column) -> dict[str, Column]:
        return {
            "zero_count": flag == 0,
            "one_count": flag == 1,
            "null_count": flag.isNull(),
            "violations": ~flag.isin(0, 1),
        }

    return union_all(
        _count_per_column(
            read_table(spark, folder, table), table.name, table.flags, build_conditions
        )
        for table in STORED_TABLES
        if table.flags
    )


@job
def check_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count each JSON column's values by state, including those reports would silently skip."""

    def build_conditions(state_col: Column) -> dict[str, Column]:
        return {f"{state}_count": state_col == state for state in _JSON_STATES}

    def profile_table(table: Table) -> DataFrame:
        states = {
            name: _classify_json(name)
            for name in table.columns
            if name.endswith("_json")
        }
        states_df = repartition_for_parallelism(
            read_table(spark, folder, table)
        ).select(*alias_columns(states))
        return _count_per_column(states_df, table.name, list(states), build_conditions)

    return profile_table(LAUNCHES).unionByName(profile_table(PAYLOADS))


def _classify_json(column: str) -> Column:
    raw_json = F.col(column)
    open_bracket, close_bracket = "{}" if column == "dragon_json" else "[]"
    return (
        F.when(raw_json.isNull(), "null")
        .when(raw_json == open_bracket + close_bracket, "empty")
        .when(~is_well_formed(raw_json), "malformed")
        .when(~raw_json.rlike(rf"^\s*\{open_bracket}"), "wrong_kind")
        .when(raw_json.rlike(rf"^\s*\{open_bracket}\s*\{close_bracket}"), "empty")
        .otherwise("filled")
    )


def _count_per_column(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    build_conditions: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with a count for each condition, using a single table scan."""
    counts = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in build_conditions(F.col(column)).items()
            ),
        )
        for column in columns
    )
    return df.select(F.inline(F.array(*counts)))


@job
def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for each foreign key, whether enforced at load time or undeclared."""
    tables = {table.name: read_table(spark, folder, table) for table in STORED_TABLES}
    # The placeholder row keeps a foreign key in the result when both of its tables are empty.
    placeholder_df = spark.range(1, numPartitions=1).select(F.lit(None).cast("string"))
    key_dfs = []
    for child, foreign_key, parent, parent_key in _FOREIGN_KEYS:
        child_df = tables[child.name].select(foreign_key, F.lit(True))
        parent_df = (
            tables[parent.name]
            .select(parent_key)
            .union(placeholder_df)
            .select(parent_key, F.lit(False))
        )
        metadata_cols = {
            "table_name": F.lit(child.name),
            "column_name": F.lit(foreign_key),
            "enforced": F.lit(foreign_key in child.references),
        }
        key_dfs.append(
            child_df.union(parent_df).toDF("value", "refers").withColumns(metadata_cols)
        )

    row_count = F.col("rows")
    is_null = F.isnull("value")
    return (
        union_all(key_dfs)
        .groupBy("table_name", "column_name", "enforced", "value")
        .agg(
            F.count_if("refers").alias("rows"),
            (~is_null & F.bool_and("refers")).alias("orphan"),
        )
        .groupBy("table_name", "column_name", "enforced")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(F.col("orphan"), row_count).otherwise(0)).alias("orphan_rows"),
            F.count_if("orphan").alias("orphan_values"),
        )
    )


@job
def check_date_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """List launches with missing, unparseable or inconsistent dates, and any gap in seconds."""
    launches_df = read_table(spark, folder, LAUNCHES).select(
        "id", "date_key", "date_unix"
    )
    dates_df = read_table(spark, folder, LAUNCH_DATES).select(
        "launch_id",
        epoch_seconds("date_utc").alias("utc"),
        epoch_seconds("date_local").alias("local"),
        F.col("static_fire_date_unix").alias("fired"),
    )
    unix_ts, utc_ts, local_ts, static_fire_ts = map(
        F.col, ("date_unix", "utc", "local", "fired")
    )

    def build_violation(
        problem: str, condition: Column, diff_seconds: Column | None = None
    ) -> Column:
        diff = F.lit(diff_seconds).cast("bigint")
        return F.when(
            condition,
            F.struct(F.lit(problem).alias("problem"), diff.alias("seconds_off")),
        )

    violations = F.array(
        build_violation("bad_utc", utc_ts.isNull()),
        build_violation("no_unix", unix_ts.isNull()),
        build_violation(
            "unix_differs", unix_ts != utc_ts, F.try_subtract(unix_ts, utc_ts)
        ),
        build_violation("local_differs", local_ts != utc_ts, local_ts - utc_ts),
        build_violation(
            "fired_after_launch",
            static_fire_ts > unix_ts,
            F.try_subtract(static_fire_ts, unix_ts),
        ),
    )
    return (
        join_launch_dates(launches_df, dates_df, "utc", "local", "fired")
        .select("id", F.inline(violations))
        .where("problem IS NOT NULL")
    )


@job
def check_core_flight_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """List core rows whose flight number differs from their position in the core's history."""
    flights_df = core_flights(spark, folder, core_columns=["flight"])
    return (
        add_core_window_columns(flights_df, expected_flight=RunningSum(F.lit(1)))
        .where("flight <> expected_flight")
        .select("id", "core_id", "launch_id", "flight", "expected_flight")
    )


@job
def shared_catalogue_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find NORAD catalogue numbers shared by multiple payloads, a sign of duplicate records."""
    norad_ids_df = (
        repartition_for_parallelism(read_table(spark, folder, PAYLOADS))
        .where("id IS NOT NULL")
        .select(
            "id", "launch_id", F.explode(elements("norad_ids_json")).alias("element")
        )
        .select("id", "launch_id", as_integer("element").alias("norad_id"))
        .where("norad_id IS NOT NULL")
    )
    # Unpivot payload and launch ids into separate rows so one distinct() deduplicates both.
    distinct_ids_df = norad_ids_df.unpivot(
        "norad_id", ["id", "launch_id"], "role", "claimant"
    ).distinct()
    payload_id = F.when(F.col("role") == "id", F.col("claimant"))
    return (
        distinct_ids_df.groupBy("norad_id")
        .agg(
            F.count(payload_id).alias("payload_count"),
            F.min(payload_id).alias("first_payload"),
            F.max(payload_id).alias("last_payload"),
            (F.count("claimant") - F.count(payload_id)).alias("launch_count"),
        )
        .where("payload_count > 1")
    )


@job
def check_payload_measures(spark: SparkSession, folder: str) -> DataFrame:
    """List out-of-range or inconsistent payload measurements, one row per violation.

    Masses in kilograms and pounds may differ by 1 kg or 1% due to rounding. Nulls are ignored.
    """
    mass_kg = F.col("mass_kg")
    mass_lbs = F.col("mass_lbs")
    apoapsis = F.col("apoapsis_km")
    periapsis = F.col("periapsis_km")
    diff_kg = F.nanvl(F.abs(mass_lbs * KG_PER_POUND - mass_kg), F.lit(0.0))
    checks = {
        "negative_mass": F.least(mass_kg, mass_lbs) < 0,
        "masses_differ": (diff_kg > 1) & (diff_kg > 0.01 * mass_kg),
        "height_not_positive": F.least(apoapsis, periapsis) <= 0,
        "heights_swapped": periapsis > apoapsis,
        "bad_inclination": ~F.col("inclination_deg").between(0, 180),
        "negative_lifespan": F.col("lifespan_years") < 0,
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        read_table(spark, folder, PAYLOADS)
        .select("id", "name", "launch_id", F.explode(violations).alias("problem"))
        .where("problem IS NOT NULL")
    )
