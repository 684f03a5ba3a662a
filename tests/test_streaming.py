"""Streams give the same result however the feeds are cut, ordered and interrupted."""

import hashlib
import json
import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from downrange.cli import main
from downrange.plans.reports.headline import failure_rate_by_year
from downrange.sources.store import Store
from downrange.sources.tables import empty_table
from downrange.streaming import ingest, ingest_sql, live, reports, reports_sql, state
from downrange.streaming.live import LiveFolder, Pace, Revision
from tests.support.compare import assert_matches_sql
from tests.support.tables import (
    feed,
    launch,
    launch_record,
    read_rows,
    write_rows,
    write_tables,
)

FEED_TABLES = ("rocket_feed", "launch_feed", "payload_feed")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = [
    (ingest.stream_upsert_launches, ingest_sql.STREAM_UPSERT_LAUNCHES),
    (ingest.stream_match_payloads, ingest_sql.STREAM_MATCH_PAYLOADS),
    (ingest.stream_feed_health, ingest_sql.STREAM_FEED_HEALTH),
    (reports.stream_failure_rate_by_year, reports_sql.STREAM_FAILURE_RATE_BY_YEAR),
    (reports.stream_customer_counts, reports_sql.STREAM_CUSTOMER_COUNTS),
    (reports.stream_core_turnaround, reports_sql.STREAM_CORE_TURNAROUND),
]


class FeedArrivalSimulator:
    """A folder into which shuffled feeds are delivered part by part."""

    def __init__(self, source, folder, parts):
        self.folder, self._parts = folder, parts
        self._feeds = {name: read_rows(source, name) for name in FEED_TABLES}
        for rows in self._feeds.values():
            random.Random(4).shuffle(rows)
        folder.mkdir()
        shutil.copy(f"{source}/launches.parquet", folder)

    def deliver(self, part):
        for name, rows in self._feeds.items():
            path = self.folder / f"{name}.parquet" / f"{part}.parquet"
            write_rows(path, name, rows[part :: self._parts])


@pytest.mark.parametrize(
    ("job", "sql"), STREAMS, ids=[job.__name__ for job, _ in STREAMS]
)
def test_shuffled_feeds_with_crashes(
    spark, awkward_tables, tmp_path, monkeypatch, job, sql
):
    arrivals = FeedArrivalSimulator(awkward_tables, tmp_path / "in", parts=3)
    monkeypatch.setattr(live, "MAX_LAYERS", 2)
    publish = Revision.publish

    def run():
        return job(
            spark, str(arrivals.folder), str(tmp_path / "out"), ONE_FILE_PER_BATCH
        )

    def crash_before_publishing(revision, micro_batch):
        if micro_batch >= 0:
            raise OSError("a crash made up for the test")
        publish(revision, micro_batch)

    def crash_after_publishing(revision, micro_batch):
        publish(revision, micro_batch)
        if micro_batch == 1:
            raise OSError("a crash made up for the test")

    for part, crash in enumerate([crash_before_publishing, crash_after_publishing]):
        arrivals.deliver(part)
        monkeypatch.setattr(Revision, "publish", crash)
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            run()
    arrivals.deliver(2)
    monkeypatch.setattr(Revision, "publish", publish)

    assert_matches_sql(run(), sql, awkward_tables)
    assert Store(spark, tmp_path / "out").latest().facts["micro_batch"] == 2


def test_each_distinct_record_is_passed_on_once_across_restarts(
    spark, awkward_tables, tmp_path
):
    arrivals = FeedArrivalSimulator(awkward_tables, tmp_path / "in", parts=3)
    for parts in ([0], [1, 2], []):
        for part in parts:
            arrivals.deliver(part)
        result = ingest.stream_drop_repeats(
            spark, str(arrivals.folder), str(tmp_path / "out"), ONE_FILE_PER_BATCH
        ).collect()

    records = read_rows(awkward_tables, "launch_feed")
    digests = {
        row["seq"]: hashlib.sha256(row["doc"].encode()).hexdigest() for row in records
    }
    assert len(set(digests.values())) < len(digests)
    assert sorted(row.doc_sha256 for row in result) == sorted(set(digests.values()))
    assert all(digests[row.seq] == row.doc_sha256 for row in result)
    docs = {row["seq"]: row["doc"] for row in records}
    named = [row for row in result if row.launch_id is not None]
    assert named and all(
        str(json.loads(docs[row.seq])["id"]) == row.launch_id for row in named
    )


def test_corrections_remove_rows_that_they_empty(spark, tmp_path):
    def version(year, core):
        date = f"{year}-01-01"
        return launch_record(
            "a", date_utc=date, date_unix=5, success=False, cores=[{"core": core}]
        )

    folder = tmp_path / "in"
    for row in feed([version(2019, "old"), version(2020, "new")]):
        write_rows(
            folder / f"launch_feed.parquet/{row['seq']}.parquet", "launch_feed", [row]
        )
        years = reports.stream_failure_rate_by_year(
            spark, str(folder), str(tmp_path / "years")
        )
        cores = reports.stream_core_turnaround(
            spark, str(folder), str(tmp_path / "cores")
        )

    assert years.collect() == [(2020, 1, 0, 1, 100.0)]
    assert cores.collect() == [("new", 1, 5, None, None)]


def test_launches_share_python_calls_and_are_not_copied_to_idle_salts(
    spark, tmp_path, monkeypatch
):
    stored = [launch(f"l{number}") for number in range(300)]
    folder = write_tables(
        tmp_path,
        launches=stored,
        launch_feed=feed([launch_record("new")]),
        payload_feed=feed([{"launch": "l7"}, {"launch": "new"}, {"launch": "unknown"}]),
    )
    steps, stop = [], StreamingQuery.stop

    def note_steps_and_stop(query):
        steps.extend(
            step for batch in query.recentProgress for step in batch.stateOperators
        )
        stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", note_steps_and_stop)
    monkeypatch.setattr(state, "KEY_BUCKETS", 4, raising=False)
    matches = ingest.stream_match_payloads(spark, folder)

    assert_matches_sql(matches, ingest_sql.STREAM_MATCH_PAYLOADS, folder)
    assert (
        sum(step.numRowsUpdated for step in steps if "Pandas" in step.operatorName) == 4
    )
    assert len(stored) < sum(step.numRowsUpdated for step in steps) < len(stored) + 20


def test_a_revision_leaves_the_other_keys_of_its_bucket_alone(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "KEY_BUCKETS", 1)
    versions = [
        ("b", 2017),
        ("a", 2018),
        ("b", 2019),
        ("c", 2019),
        ("a", 2020),
        ("c", 2021),
    ]
    late, *rows = feed(
        [
            launch_record(key, date_utc=f"{year}-01-01", success=False)
            for key, year in versions
        ]
    )
    folder = tmp_path / "in"
    for part, arrived in enumerate([rows[:3], [rows[3]], [late, rows[4]]]):
        write_rows(
            folder / f"launch_feed.parquet/{part}.parquet", "launch_feed", arrived
        )
        years = reports.stream_failure_rate_by_year(
            spark, str(folder), str(tmp_path / "out")
        )

    assert sorted(years.select("year", "total").collect()) == [
        (2019, 1),
        (2020, 1),
        (2021, 1),
    ]


def test_a_replaced_record_still_beats_a_late_older_one(spark, tmp_path):
    records = [
        launch_record("a", "X"),
        launch_record("b", "X"),
        launch_record("b", "Y"),
    ]
    oldest, *newer = feed([*records, {"id": "c"}])
    folder = tmp_path / "in"
    output = str(tmp_path / "out")
    write_rows(folder / "launches.parquet", "launches", [])
    for part, rows in enumerate([newer, [oldest]]):
        write_rows(folder / f"launch_feed.parquet/{part}.parquet", "launch_feed", rows)
        launches = ingest.stream_upsert_launches(spark, str(folder), output)

    assert launches.select("id", "name").collect() == [("b", "Y")]
    assert LiveFolder(spark, output).read(ingest.REJECTED_RECORDS).select(
        "seq"
    ).collect() == [(4,)]


def test_reports_open_the_launches_that_a_stream_keeps(spark, tmp_path, capsys):
    folder = tmp_path / "in"
    output = str(tmp_path / "out")
    write_tables(
        folder,
        launches=[
            launch("a", year=2019, success=0),
            launch("b", name="X", year=2019, success=0),
        ],
        launch_feed=feed(
            [launch_record("c", "X", date_utc="2019-05-01", success=True)]
        ),
    )
    ingest.stream_upsert_launches(spark, str(folder), output)

    assert failure_rate_by_year(spark, output).collect() == [(2019, 1, 1, 2, 50.0)]
    assert main(["run", "failure_rate_by_year", output]) == 0
    assert "|2019|1|1|2|50.0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("job", [job for job, _ in STREAMS])
def test_a_micro_batch_uses_rocksdb_and_reads_no_earlier_result(
    spark, tmp_path, monkeypatch, job
):
    folder, output = tmp_path / "in", tmp_path / "out"
    flight = launch_record("a", success=True, date_unix=1, cores=[{"core": "c"}])
    record = flight | {"launch": "a", "customers": ["x"]}
    write_rows(folder / "launches.parquet", "launches", [launch("a")])
    monkeypatch.setattr(
        LiveFolder, "read", lambda _, kept: empty_table(spark, kept.table)
    )
    for row in feed([record, record]):
        for name in FEED_TABLES:
            write_rows(folder / f"{name}.parquet/{row['seq']}.parquet", name, [row])
        job(spark, str(folder), str(output))
        for file in output.glob("versions/*/*/part-*.parquet"):
            # Made up for the test, so that opening the file would fail.
            file.write_text("no Parquet")

    assert Store(spark, output).latest().facts["micro_batch"] == 1
    assert "RocksDBStateStoreProvider" in (output / "checkpoint/offsets/1").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
