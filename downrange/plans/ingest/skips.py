"""Dead-letter table of skipped payload records, stored in full so they can be retried."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.operators.skew import salted_join
from downrange.schemas import Table
from downrange.sources.feeds import has_launch_id
from downrange.workspace import materialize

STATUS_STILL_SKIPPED = "still_skipped"
STATUS_RECOVERED = "recovered"
SKIP_REASON_BY_COUNTER = {
    "skipped_null": "null_launch_id",
    "skipped_missing": "missing_launch",
}

SKIPPED_PAYLOADS = Table(
    "skipped_payloads",
    {
        "seq": "BIGINT",
        "batch_id": "BIGINT",
        "payload_id": "STRING",
        "launch_id": "STRING",
        "reason": "STRING",
        "outcome": "STRING",
        "doc": "STRING",
        # Sort key across all loads, and whether a later record with the same id was loaded.
        "position": "STRUCT<commit: BIGINT, step: BIGINT, seq: BIGINT>",
        "superseded": "BOOLEAN",
    },
)


def with_skip_reason(skipped: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the keys, skip reason and ``extra_columns`` of payloads with no matching launch."""
    reason = F.when(has_launch_id(), "missing_launch").otherwise("null_launch_id")
    return skipped.select(
        "seq",
        F.col("id").alias("payload_id"),
        "launch_id",
        reason.alias("reason"),
        *extra_columns,
    )


def count_skips(placements: DataFrame) -> DataFrame:
    """Compute the ``SKIP_REASON_BY_COUNTER`` counts for each ``batch_id`` with skipped records."""
    skipped = with_skip_reason(placements.where("NOT accepted"), "batch_id")
    return skipped.groupBy("batch_id").agg(
        *(
            F.count_if(F.col("reason") == reason).alias(name)
            for name, reason in SKIP_REASON_BY_COUNTER.items()
        )
    )


def add_skips(
    earlier: DataFrame, placements: DataFrame, raw: DataFrame, commit: int
) -> DataFrame:
    """Append a commit's skipped records to ``earlier`` and update the ``superseded`` flags.

    ``placements`` indicates which of the ``raw`` records the commit accepted.
    """
    position = F.struct(F.lit(commit), "step", "seq").cast(
        SKIPPED_PAYLOADS.columns["position"]
    )
    records = placements.withColumn("position", position)
    new_skips = (
        with_skip_reason(records.where("NOT accepted"), "batch_id", "position")
        .join(raw.select("seq", "doc"), "seq")
        .withColumns(
            {"outcome": F.lit(STATUS_STILL_SKIPPED), "superseded": F.lit(False)}
        )
    )
    loaded = records.where("accepted").selectExpr("id AS payload_id", "position")
    skipped_ids = earlier.select("payload_id").union(
        records.where("NOT accepted").select("id")
    )
    return _mark_superseded(
        earlier.unionByName(new_skips), loaded, sized_by=skipped_ids
    )


def retry(skips: DataFrame, launches: DataFrame) -> DataFrame:
    """Return all skipped records with an updated ``outcome`` and a ``settled`` flag for this retry.

    A pending record is ``settled`` if its launch now exists. It is marked outdated if a later
    record with the same id was loaded or is being recovered, and recovered otherwise.
    """
    launch_ids = launches.selectExpr("id AS launch_id", "true AS present").where(
        has_launch_id()
    )
    is_resolved = F.isnotnull("present") & F.equal_null(
        "outcome", F.lit(STATUS_STILL_SKIPPED)
    )
    retried = materialize(
        salted_join(skips, launch_ids, "launch_id", "left").select(
            *skips.columns, is_resolved.alias("settled")
        )
    )
    return _mark_superseded(retried, retried.where("settled"), retried).withColumn(
        "outcome", _skip_outcome()
    )


def _skip_outcome() -> Column:
    resolved_outcome = F.when(F.col("superseded"), "outdated").otherwise(
        STATUS_RECOVERED
    )
    return F.when(F.col("settled"), resolved_outcome).otherwise(F.col("outcome"))


def _mark_superseded(
    skips: DataFrame, loaded: DataFrame, sized_by: DataFrame
) -> DataFrame:
    latest = loaded.groupBy("payload_id").agg(F.max("position").alias("latest"))
    is_superseded = F.when(F.col("latest") > F.col("position"), True).otherwise(
        F.col("superseded")
    )
    return (
        salted_join(skips, latest, "payload_id", "left", sized_by=sized_by)
        .withColumn("superseded", is_superseded)
        .select(*skips.columns)
    )
