"""Merge valid feed records into the five tables.

Records are applied in ``step`` order. Within a step, rockets come first, then launches, then
payloads, each ordered by ``seq``. All steps are applied in one pass over the stored tables, with
the same result as applying the records one at a time. The only point-in-time check is
whether a payload's launch exists, so each launch gets a validity interval (see
:func:`_tenures`): the range of steps during which it is present.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.operators import union_all
from downrange.operators.merge import (
    delete_matching,
    find_first_matches,
    split_by_keys,
    deduplicate_by_any_key,
    nullify_matching_keys,
    upsert,
)
from downrange.operators.skew import salted_join
from downrange.plans.ingest.core_ids import count_cores, assign_core_ids
from downrange.plans.ingest.flatten import select_launch_dates, launch_rows
from downrange.schemas import LAUNCH_DATES, LAUNCHES, ROCKETS
from downrange.sizing import is_small
from downrange.sources.feeds import FeedSet, has_launch_id
from downrange.workspace import materialize, run_concurrently

# The tables that each feed's records can modify.
TABLES_BY_FEED = {
    "rockets": ("rockets",),
    "launches": ("launches", "launch_dates", "launch_cores", "payloads"),
    "payloads": ("payloads",),
}

_ORDER_COLUMNS = ("step", "seq")


class FeedMerge:
    """Merge parsed ``records`` into the ``stored`` tables; ``core_id`` is the last issued core id.

    ``placements`` indicates whether each payload record is ``accepted`` or skipped.
    """

    def __init__(self, stored: Mapping[str, DataFrame], records: FeedSet, core_id: int):
        self._stored = stored
        self._records = records
        self._core_id = core_id
        self._tenures = materialize(_tenures(stored["launches"], records.launches))
        self._replaced = self._tenures.where("seq IS NULL").select("id")
        self._untouched = stored["launches"].join(self._replaced, "id", "left_anti")
        open_intervals = self._tenures.where("ended IS NULL")
        self._staying = records.launches.join(open_intervals, "seq", "left_semi")
        self.placements = materialize(
            _resolve_payload_links(records.payloads, self._tenures, self._untouched)
        )

    def tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return the requested tables with all records applied."""
        builders = {
            "rockets": self._rockets,
            "launches": self._launches,
            "launch_dates": self._dates,
            "launch_cores": self._cores,
            "payloads": self._payloads,
        }
        # Build concurrently, because planning a large table runs a Spark job to detect hot keys.
        merged_tables = run_concurrently(
            self._tenures.sparkSession, *(builders[name] for name in names)
        )
        return dict(zip(names, merged_tables, strict=True))

    def last_core_id(self) -> int:
        """Return the highest core row id issued once all records are applied."""
        return self._core_id + count_cores(self._records.launches)

    def with_sizes(self, steps: DataFrame) -> DataFrame:
        """Add the table row counts and the last core id as of the end of each row's ``step``.

        The counts are running totals of per-step inserts and deletes, so intermediate tables
        are never built.
        """

        def running_total(delta_column: str) -> Column:
            # The unpartitioned window holds only a baseline row plus one row per step of a commit.
            return F.sum(F.sum(delta_column)).over(Window.orderBy("step"))

        deltas = union_all([_counter_deltas(steps, "step"), *self._size_changes()])
        sizes = deltas.groupBy("step").agg(
            running_total("launches").alias("launch_rows"),
            running_total("cores").alias("core_rows"),
            running_total("payloads").alias("payload_rows"),
            running_total("unlinked").alias("unlinked_payloads"),
            (running_total("core_ids") + self._core_id).alias("last_core_id"),
        )
        return steps.join(sizes, "step")

    def _rockets(self) -> DataFrame:
        records = self._records.rockets
        return upsert(
            self._stored["rockets"], records, ROCKETS.unique, F.struct(*_ORDER_COLUMNS)
        )

    def _launches(self) -> DataFrame:
        return self._untouched.unionByName(launch_rows(self._staying, "seq"))

    def _dates(self) -> DataFrame:
        records = select_launch_dates(self._records.launches, *_ORDER_COLUMNS)
        return upsert(
            self._stored["launch_dates"],
            records,
            LAUNCH_DATES.unique,
            F.struct(*_ORDER_COLUMNS),
        )

    def _cores(self) -> DataFrame:
        retained = delete_matching(
            self._stored["launch_cores"], self._replaced, "launch_id"
        )
        inserted = assign_core_ids(
            self._records.launches, self._staying, self._core_id, _ORDER_COLUMNS
        )
        return retained.unionByName(inserted)

    def _payloads(self) -> DataFrame:
        stored = self._stored["payloads"]
        accepted = self.placements.where("accepted")
        links = deduplicate_by_any_key(
            accepted, ["id"], F.struct(*_ORDER_COLUMNS)
        ).select(
            "seq",
            F.when(F.isnull("unlinked_in"), F.col("launch_id")).alias("launch_id"),
        )
        upserted = self._records.payloads.drop("launch_id").join(links, "seq")
        upserted_ids = accepted.select("id").distinct()
        unchanged = stored.limit(0)
        if not (is_small(upserted_ids) and is_small(self._replaced)):
            stored, unchanged = split_by_keys(
                stored, id=upserted_ids, launch_id=self._replaced
            )
        retained = delete_matching(stored, upserted_ids, "id")
        unlinked = nullify_matching_keys(
            retained, self._replaced, "launch_id", sized_by=stored
        )
        return union_all([unchanged, unlinked, upserted.select(*stored.columns)])

    def _size_changes(self) -> list[DataFrame]:
        """Return the baseline row counts and all per-step changes as :func:`_counter_deltas`."""
        stored, cores = self._stored, F.col("cores")
        core_counts = self._records.launches.select(
            *_ORDER_COLUMNS, F.size(cores).alias("cores")
        )
        incoming = self._tenures.join(core_counts, "seq")
        stored_core_counts = (
            stored["launch_cores"].groupBy("launch_id").count().toDF("id", "cores")
        )
        replaced = self._tenures.where("seq IS NULL").join(
            stored_core_counts, "id", "left"
        )

        # Only the first accepted record for a payload id changes the row count.
        accepted = self.placements.where("accepted")
        first_steps = (
            accepted.dropna(subset="id").groupBy("id").agg(F.min("step").alias("step"))
        )
        first_upserts = first_steps.join(
            stored["payloads"].groupBy("id").count(), "id", "left"
        )
        return [
            _counter_deltas(stored["launches"], None, launches=1),
            _counter_deltas(stored["launch_cores"], None, cores=1),
            _counter_deltas(stored["payloads"], None, payloads=1),
            _counter_deltas(core_counts, "step", core_ids=cores),
            _counter_deltas(incoming, "began", launches=1, cores=cores),
            _counter_deltas(
                incoming.where("ended IS NOT NULL"), "ended", launches=-1, cores=-cores
            ),
            _counter_deltas(replaced, "ended", launches=-1, cores=-F.zeroifnull(cores)),
            _counter_deltas(accepted.where("id IS NULL"), "step", payloads=1),
            _counter_deltas(first_upserts, "step", payloads=1 - F.zeroifnull("count")),
            *self._link_changes(accepted, first_steps),
        ]

    def _link_changes(
        self, accepted: DataFrame, first_steps: DataFrame
    ) -> list[DataFrame]:
        """Return deltas counting a payload as unlinked from its launch's deletion until replaced."""
        replaced_launches = self._tenures.where("seq IS NULL").select("id", "ended")
        stored = self._stored["payloads"].select("id", "launch_id")
        stored_unlinked = salted_join(
            stored,
            replaced_launches.toDF("launch_id", "unlinked_in"),
            "launch_id",
            "left",
        )
        stored_unlinked = salted_join(
            stored_unlinked.where("launch_id IS NULL OR unlinked_in IS NOT NULL"),
            first_steps.toDF("id", "next_id_step"),
            "id",
            "left",
            sized_by=stored,
        )
        incoming_unlinked = accepted.where("unlinked_in IS NOT NULL")
        with_id = incoming_unlinked.join(
            _build_key_versions(accepted.dropna(subset="id"), "id"), "seq"
        )
        without_id = incoming_unlinked.where("id IS NULL").withColumn(
            "next_id_step", F.lit(None)
        )
        intervals = materialize(
            union_all(
                df.select("unlinked_in", "next_id_step")
                for df in (stored_unlinked, with_id, without_id)
            )
        ).where("(next_id_step <= unlinked_in) IS NOT TRUE")
        return [
            _counter_deltas(intervals, "unlinked_in", unlinked=1),
            _counter_deltas(
                intervals.dropna(subset="next_id_step"), "next_id_step", unlinked=-1
            ),
        ]


def _tenures(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return validity intervals (``id``, ``seq``, ``began``, ``ended``) for affected launches.

    Includes records that are still current at the end of their own step, and replaced
    stored launches, which have null ``seq`` and ``began``. An interval ends at the first
    later step that has a record with the same id or name.
    """
    versions = _build_key_versions(records, "id").join(
        _build_key_versions(records, "name").drop("step"), "seq"
    )
    end_step = F.least("next_id_step", "next_name_step")
    incoming = versions.select(
        "id", "seq", F.col("step").alias("began"), end_step.alias("ended")
    )
    matches = find_first_matches(stored, records, LAUNCHES.unique, "step")
    replaced = matches.select("id", F.col("claimed").alias("ended"))
    return incoming.unionByName(replaced, allowMissingColumns=True)


def _build_key_versions(records: DataFrame, key: str) -> DataFrame:
    """Return the latest ``seq`` per key and step, with the next step in which the key appears."""
    # Aggregating first limits the window to one row per key and step, regardless of duplicates.
    next_step = F.lead("step").over(Window.partitionBy(key).orderBy("step"))
    return (
        records.groupBy(key, "step")
        .agg(F.max("seq").alias("seq"))
        .withColumn(f"next_{key}_step", next_step)
    )


def _resolve_payload_links(
    payloads: DataFrame, intervals: DataFrame, unchanged_launches: DataFrame
) -> DataFrame:
    """Determine whether each payload record's launch exists at its step, and when it is deleted."""

    def covers_step(interval: Column) -> Column:
        start = interval["began"]
        end = interval["ended"]
        step = F.col("step")
        return (start.isNull() | (start <= step)) & (end.isNull() | (step < end))

    # A launch has at most one interval per step.
    changed_launches = intervals.groupBy("id").agg(
        F.collect_list(F.struct("began", "ended"))
    )
    unbounded = F.array(
        F.struct(F.lit(None).alias("began"), F.lit(None).alias("ended"))
    )
    launches = changed_launches.union(unchanged_launches.select("id", unbounded)).toDF(
        "launch_id", "spans"
    )
    payload_keys = payloads.select(*_ORDER_COLUMNS, "batch_id", "id", "launch_id")
    return (
        salted_join(payload_keys, launches, "launch_id", "left")
        .withColumn("span", F.get(F.filter("spans", covers_step), 0))
        .select(
            *payload_keys.columns,
            (has_launch_id() & F.isnotnull("span")).alias("accepted"),
            F.col("span.ended").alias("unlinked_in"),
        )
    )


def _counter_deltas(
    df: DataFrame, step_column: str | None, **deltas: Column | int
) -> DataFrame:
    """Return each row's counter deltas at the step in ``step_column`` (None for the baseline)."""
    counters = ("launches", "cores", "payloads", "unlinked", "core_ids")
    columns = (F.lit(deltas.get(counter, 0)) for counter in counters)
    return df.select(step_column or F.lit(None), *columns).toDF("step", *counters)
