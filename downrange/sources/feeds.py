"""JSON field mappings and required columns for the rocket, launch and payload feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.documents import Field, FieldKind, extract_fields
from downrange.schemas import LAUNCH_FEED, PAYLOAD_FEED, ROCKET_FEED, Table
from downrange.sizing import repartition_for_parallelism
from downrange.sources.tables import read_or_empty, read_table, stream_table


@dataclass(frozen=True)
class Feed:
    """A feed definition: name, raw table, JSON fields and required columns."""

    name: str
    table: Table
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ()

    @property
    def is_complete(self) -> Column:
        """Whether all required columns of a parsed record are non-null."""
        return reduce(and_, map(F.isnotnull, self.required), F.lit(True))

    @property
    def lacking(self) -> Column:
        """An array of the names of required columns that are null in a parsed record."""
        missing_names = (F.when(F.isnull(column), column) for column in self.required)
        return F.array_compact(F.array(*missing_names).cast("array<string>"))

    def field(self, column: str) -> Field:
        """Return the field definition for the given column."""
        return next(field for field in self.fields if field.column == column)

    def parse(
        self, raw_df: DataFrame, *columns: str, keep: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Parse raw records into the given typed columns, defaulting to all fields."""
        return extract_fields(
            raw_df, [self.field(column) for column in columns] or self.fields, keep
        )

    def read(
        self,
        spark: SparkSession,
        folder: str,
        *columns: str,
        keep: Sequence[str] = ("seq",),
    ) -> DataFrame:
        """Read the feed's records from a folder and parse them with :meth:`parse`."""
        return self.parse(self.raw(spark, folder), *columns, keep=keep)

    def raw(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the feed's raw records, repartitioning if needed for parallel parsing."""
        return repartition_for_parallelism(read_table(spark, folder, self.table))

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int
    ) -> DataFrame:
        """Stream the feed's raw records, repartitioning if needed for parallel parsing."""
        records = stream_table(spark, folder, self.table, files_per_batch)
        return repartition_for_parallelism(
            records, sized_by=read_or_empty(spark, folder, self.table)
        )


ROCKET_RECORDS = Feed(
    "rockets",
    ROCKET_FEED,
    (
        Field("id"),
        Field("name"),
        Field("type"),
        Field("active", FieldKind.FLAG),
        Field("stages", FieldKind.INTEGER),
        Field("boosters", FieldKind.INTEGER),
        Field("cost_per_launch", FieldKind.INTEGER),
        Field("success_rate_pct", FieldKind.INTEGER),
        Field("first_flight"),
        Field("country"),
        Field("company"),
        Field("height_meters", FieldKind.NUMBER, "height.meters"),
        Field("diameter_meters", FieldKind.NUMBER, "diameter.meters"),
        Field("mass_kg", FieldKind.NUMBER, "mass.kg"),
        Field("description"),
    ),
    required=("name",),
)

# Fields of each element in a launch record's cores array.
CORE_FIELDS = (
    Field("core_id", path="core"),
    Field("flight", FieldKind.INTEGER),
    Field("gridfins", FieldKind.FLAG),
    Field("legs", FieldKind.FLAG),
    Field("reused", FieldKind.FLAG),
    Field("landing_attempt", FieldKind.FLAG),
    Field("landing_success", FieldKind.FLAG),
    Field("landing_type"),
    Field("landpad"),
)

LAUNCH_RECORDS = Feed(
    "launches",
    LAUNCH_FEED,
    (
        Field("id"),
        Field("flight_number", FieldKind.INTEGER),
        Field("name"),
        Field("date_utc"),
        Field("date_local"),
        Field("date_precision"),
        Field("date_unix", FieldKind.INTEGER),
        Field("static_fire_date_utc"),
        Field("static_fire_date_unix", FieldKind.INTEGER),
        Field("tbd", FieldKind.FLAG),
        Field("net", FieldKind.FLAG),
        Field("launch_window", FieldKind.INTEGER, "window"),
        Field("rocket"),
        Field("success", FieldKind.FLAG),
        Field("details"),
        Field("fairings_reused", FieldKind.FLAG, "fairings.reused"),
        Field("fairings_recovery_attempt", FieldKind.FLAG, "fairings.recovery_attempt"),
        Field("fairings_recovered", FieldKind.FLAG, "fairings.recovered"),
        Field("fairings_ships_json", FieldKind.LIST, "fairings.ships"),
        Field("failures_json", FieldKind.LIST, "failures"),
        Field("crew_json", FieldKind.LIST, "crew"),
        Field("ships_json", FieldKind.LIST, "ships"),
        Field("capsules_json", FieldKind.LIST, "capsules"),
        Field("launchpad"),
        Field("upcoming", FieldKind.FLAG),
        Field("auto_update", FieldKind.FLAG, if_absent=1),
        Field("cores", FieldKind.RECORDS, members=CORE_FIELDS),
    ),
    required=("id", "name", "flight_number", "upcoming"),
)

PAYLOAD_RECORDS = Feed(
    "payloads",
    PAYLOAD_FEED,
    (
        Field("id"),
        Field("name"),
        Field("type"),
        Field("reused", FieldKind.FLAG),
        Field("launch_id", path="launch"),
        Field("customers_json", FieldKind.LIST, "customers"),
        Field("manufacturers_json", FieldKind.LIST, "manufacturers"),
        Field("nationalities_json", FieldKind.LIST, "nationalities"),
        Field("norad_ids_json", FieldKind.LIST, "norad_ids"),
        Field("mass_kg", FieldKind.NUMBER),
        Field("mass_lbs", FieldKind.NUMBER),
        Field("orbit"),
        Field("reference_system"),
        Field("regime"),
        Field("apoapsis_km", FieldKind.NUMBER),
        Field("periapsis_km", FieldKind.NUMBER),
        Field("inclination_deg", FieldKind.NUMBER),
        Field("lifespan_years", FieldKind.NUMBER),
        Field("dragon_json", FieldKind.OBJECT, "dragon"),
    ),
)

FEEDS = (ROCKET_RECORDS, LAUNCH_RECORDS, PAYLOAD_RECORDS)


def has_launch_id() -> Column:
    """Check whether a parsed payload record has a non-empty ``launch_id``, without trimming it."""
    return F.coalesce(F.col("launch_id") != "", F.lit(False))


class FeedSet(NamedTuple):
    """One DataFrame of raw or parsed records per feed, in the same order as ``FEEDS``."""

    rockets: DataFrame
    launches: DataFrame
    payloads: DataFrame

    def in_batches(self, batch_ids: Sequence[int]) -> FeedSet:
        """Filter each feed to the given batch IDs."""
        return FeedSet(*(df.where(F.col("batch_id").isin(*batch_ids)) for df in self))


def read_feeds(spark: SparkSession, folder: str) -> FeedSet:
    """Read the raw records of all three feeds from a folder."""
    return FeedSet(*(read_table(spark, folder, feed.table) for feed in FEEDS))
