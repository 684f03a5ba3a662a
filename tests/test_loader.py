"""End-to-end loader tests: output tables, audit trail, failure handling and recovery."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from downrange.plans.ingest import loader as loader_module
from downrange.plans.ingest.cascades import cascade_launch_deletes, relink_payloads
from downrange.plans.ingest.loader import Loader
from downrange.plans.ingest.loads import (
    dry_run_load,
    load_and_report,
    load_feeds,
    load_from_files,
    resume_load,
)
from downrange.plans.ingest.merges import replace_launch_cores, upsert_launches
from downrange.plans.quality.gate import IntegrityError, audit
from downrange.schemas import STORED_TABLES
from downrange.sources.feeds import FEEDS, read_feeds
from downrange.sources.store import Store
from downrange.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.store_model import StoreModel
from tests.support.tables import feed, launch, launch_record, read_rows, write_tables


def columns(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


def assert_tables_match(tables_dir, model):
    for name, expected in model.tables.items():
        actual = read_rows(tables_dir, name)
        common_columns = set(actual[0]).intersection(*expected)
        scalar_columns = sorted(
            column for column in common_columns if not column.endswith("_json")
        )
        assert_same_rows(
            columns(actual, *scalar_columns), columns(expected, *scalar_columns)
        )


def test_load_matches_sequential_reference_model(
    spark, awkward_tables, any_size, tmp_path
):
    result_df = load_feeds(spark, awkward_tables, str(tmp_path))

    model = StoreModel(awkward_tables)
    loader = Loader(spark, tmp_path)
    assert_tables_match(loader.tables_folder(), model)
    skipped_rows = read_rows(loader.audit_folder(), "skipped_payloads")
    assert sorted(row["seq"] for row in skipped_rows) == sorted(model.skipped)
    assert result_df.count() == sum(map(len, model.tables.values()))


def test_sample_load_returns_all_rows_with_lineage(spark, sample_data):
    input_dir = str(sample_data / "sf0.01")
    expected = [
        (
            name,
            (
                None
                if row.get("id", "") is None
                else str(row.get("id", row.get("launch_id")))
            ),
            row["launch_id"] if name in ("launch_cores", "payloads") else None,
            row["seq"],
        )
        for name, rows in StoreModel(input_dir).tables.items()
        for row in rows
    ]
    assert_same_rows(load_feeds(spark, input_dir).collect(), expected)


def test_resumed_load_matches_uninterrupted_load(spark, awkward_tables, tmp_path):
    ledger_df = resume_load(spark, awkward_tables, str(tmp_path))

    model = StoreModel(awkward_tables)
    assert {status for _, status, *_ in model.ledger} == {"loaded", "refused"}
    assert_same_rows(ledger_df.collect(), model.ledger)
    assert_tables_match(Loader(spark, tmp_path).tables_folder(), model)
    commits = (
        Loader(spark, tmp_path).ledger().orderBy("batch_id").select("commit").collect()
    )
    assert commits == [(1,), (1,), (2,), (2,), (2,)]

    history = Store(spark, tmp_path).history("version: STRING").collect()
    committed_dirs = {tmp_path / row.version for row in history}
    (uncommitted_dir,) = set((tmp_path / "versions").iterdir()) - committed_dirs
    assert [path.name for path in uncommitted_dir.iterdir()] == ["launches.parquet"]


def test_per_batch_commits_match_tracked_row_counts(spark, awkward_tables, tmp_path):
    loader = Loader(spark, tmp_path, seed=awkward_tables, track_sizes=True)
    loader.load_batches(read_feeds(spark, awkward_tables), per_commit=1)

    model = StoreModel(awkward_tables)
    assert_tables_match(loader.tables_folder(), model)
    assert Store(spark, tmp_path).latest().number == len(model.ledger)
    for row in loader.history().collect():
        table_names = ("launches", "launch_cores", "payloads")
        row_counts = [len(read_rows(row.folder, name)) for name in table_names]
        assert row_counts == [row.launch_rows, row.core_rows, row.payload_rows]


def test_dry_run_counts_records_by_outcome(spark, awkward_tables, any_size):
    model = StoreModel(awkward_tables)
    rejected_batch_ids = {
        batch_id for batch_id, status, *_ in model.ledger if status == "refused"
    }
    outcome_counts = defaultdict(Counter)
    for source in FEEDS:
        outcome_by_seq = {row["seq"]: "kept" for row in model.tables[source.name]}
        if source.name == "payloads":
            outcome_by_seq |= dict.fromkeys(model.skipped, "skipped")
        for row in read_rows(awkward_tables, source.table.name):
            default = (
                "refused" if row["batch_id"] in rejected_batch_ids else "superseded"
            )
            outcome_counts[row["batch_id"], source.name][
                outcome_by_seq.get(row["seq"], default)
            ] += 1

    outcomes = ("refused", "skipped", "superseded", "kept")
    expected = [
        (*key, counts.total(), *(counts[o] for o in outcomes))
        for key, counts in outcome_counts.items()
    ]
    assert_same_rows(dry_run_load(spark, awkward_tables).collect(), expected)


def test_excludes_rejected_batches_when_count_exceeds_filter_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loader_module, "BATCHES_PER_COMMIT", 1)
    batches = [[launch_record(launch_id), {}] for launch_id in "abc"] + [
        [launch_record("good")]
    ]
    input_dir = write_tables(tmp_path / "in", launch_feed=feed(*batches))
    loader = Loader(spark, tmp_path / "store")
    loader.load_at_once(read_feeds(spark, input_dir))

    assert columns(read_rows(loader.tables_folder(), "launches"), "id") == [("good",)]


def test_upsert_rules_across_batches(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        rocket_feed=feed(
            [{"id": "r1", "name": "Alpha"}, {"id": "r2", "name": "Beta"}],
            [{"id": "r3", "name": "Beta"}, {"id": "r3", "name": "Gamma"}],
            [{"id": "r1"}],
        ),
        launch_feed=feed(
            [
                launch_record("L1", "One", cores=[{"core": "c1"}]),
                launch_record("L2", "Two", cores=[{"core": "c1"}, None]),
                launch_record("L3", "Three", cores=[{"core": "c2"}]),
            ],
            [
                launch_record("L1", "One", cores=[]),
                launch_record("L8", "Two", cores=[{"core": "c3"}]),
                launch_record("L8", "Two", cores=[{"core": "c4"}]),
            ],
            [launch_record("L3", "Refused", cores=[{"core": "c5"}])],
        ),
        payload_feed=feed(
            [
                {"id": "p1", "launch": "L1"},
                {"id": "p2", "launch": "L2"},
                {"id": "early", "launch": "L8"},
                {"id": "blank", "launch": ""},
            ],
            [
                {"id": "p7", "launch": "L3"},
                {"id": "p7", "launch": "L9"},
                {"id": "p2", "launch": "L2"},
            ],
        ),
    )
    loader = Loader(spark, tmp_path / "store")
    loader.load_batches(read_feeds(spark, input_dir))

    def read_stored_rows(table, *names):
        return sorted(columns(read_rows(loader.tables_folder(), table), *names))

    assert read_stored_rows("rockets", "id", "name") == [
        ("r1", "Alpha"),
        ("r3", "Gamma"),
    ]
    assert read_stored_rows("launches", "id", "name") == [
        ("L1", "One"),
        ("L3", "Three"),
        ("L8", "Two"),
    ]
    assert read_stored_rows("launch_dates", "launch_id") == [
        ("L1",),
        ("L2",),
        ("L3",),
        ("L8",),
    ]
    assert read_stored_rows("launch_cores", "id", "launch_id", "core_id") == [
        (4, "L3", "c2"),
        (6, "L8", "c4"),
    ]
    assert read_stored_rows("payloads", "id", "launch_id") == [
        ("p1", None),
        ("p2", None),
        ("p7", "L3"),
    ]
    assert read_stored_rows("skipped_payloads", "payload_id", "reason") == [
        ("blank", "null_launch_id"),
        ("early", "missing_launch"),
        ("p2", "missing_launch"),
        ("p7", "missing_launch"),
    ]
    assert read_stored_rows("batches", "batch_id", "launches_fetched", "reasons") == [
        (1, 3, []),
        (2, 3, []),
        (3, 1, ["rockets record lacks name"]),
    ]

    loader.load_batches(read_feeds(spark, input_dir))
    assert Store(spark, tmp_path / "store").latest().number == 1


def test_empty_load_creates_all_tables(spark, empty_tables, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    loader = Loader(spark, tmp_path)
    loader.load_batches(read_feeds(spark, empty_tables))

    for table in STORED_TABLES:
        output_df = spark.read.parquet(f"{loader.tables_folder()}/{table.name}.parquet")
        expected_schema = table.traced.columns.items()
        assert output_df.dtypes == [
            (name, dtype.lower()) for name, dtype in expected_schema
        ]
    assert loader.ledger().isEmpty()
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_failed_load_does_not_commit_or_run_reports(spark, tmp_path, monkeypatch):
    def fail_audit(tables):
        raise IntegrityError("made up for the test")

    input_dir = write_tables(tmp_path / "in", launch_feed=feed([launch_record("L1")]))
    monkeypatch.setattr(loader_module, "audit", fail_audit)

    with pytest.raises(IntegrityError):
        load_and_report(spark, input_dir, str(tmp_path / "out"))
    assert Store(spark, tmp_path / "out/store").latest() is None
    assert not (tmp_path / "out/reports").exists()


def test_audit_reports_all_constraint_violations_in_loaded_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        launches=[
            launch("a", name="Twice"),
            launch("b", name="Twice", tbd=2, upcoming=None),
        ],
        launch_cores=[{"id": 1, "launch_id": "nowhere"}],
        payloads=[{"id": None}, {"id": None}],
    )

    def read_tables_with_seq(seq):
        return {
            table.name: read_table(spark, input_dir, table).selectExpr(
                "*", f"bigint({seq}) AS seq"
            )
            for table in STORED_TABLES
        }

    with pytest.raises(IntegrityError) as exc_info:
        audit(read_tables_with_seq(seq=1))
    assert str(exc_info.value).endswith(
        "launches.id is missing: 1; launches.name repeats: 1; "
        "launches.tbd is no flag: 1; launches.upcoming is null: 1"
    )
    audit(read_tables_with_seq(seq="NULL"))


def test_initial_load_records_batch_rejection_reasons(spark, awkward_tables, tmp_path):
    load_from_files(spark, awkward_tables, str(tmp_path))

    ledger_df = Loader(spark, tmp_path / "store").ledger()
    reasons = dict(ledger_df.select("batch_id", "reasons").collect())
    assert all("record lacks" in reason for reason in reasons.pop(3))
    assert reasons == {
        1: [],
        2: [],
        4: ["bad_json"],
        5: ["http_error"],
        6: ["no_answer"],
    }


def test_core_ids_are_not_reused_after_deletion(spark, tmp_path):
    records = [launch_record("a", cores=[{}, {}]), launch_record("a", cores=[])]
    first_dir = write_tables(tmp_path / "first", launch_feed=feed(records))
    assert replace_launch_cores(spark, first_dir, str(tmp_path / "out")).isEmpty()

    second_dir = write_tables(
        tmp_path / "second", launch_feed=feed([launch_record("b", cores=[{}])])
    )
    Path(second_dir, "last_core_id.txt").write_text(
        (tmp_path / "out/last_core_id.txt").read_text()
    )
    assert [row.id for row in replace_launch_cores(spark, second_dir).collect()] == [3]


def test_upsert_launches_writes_all_columns_and_reports_rejected_records(
    spark, tmp_path
):
    records = [
        launch_record("a", crew=[{"crew": "é", "role": None}]),
        {"id": "b", "upcoming": 0},
    ]
    input_dir = write_tables(
        tmp_path / "in",
        launches=[launch("a", details="old")],
        launch_feed=feed(records),
    )
    upsert_launches(spark, input_dir, str(tmp_path / "out"))

    (row,) = read_rows(tmp_path / "out", "launches")
    assert row["details"] is None
    assert json.loads(row["crew_json"]) == [{"crew": "é", "role": None}]
    rejected_rows = read_rows(tmp_path / "out", "left_out")
    assert columns(rejected_rows, "seq", "lacking") == [(2, ["name", "flight_number"])]


def test_deleting_a_launch_drops_its_cores_and_unlinks_its_payloads(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        launches=[launch("a", name="Taken"), launch("b")],
        launch_cores=[{"id": 1, "launch_id": "a"}, {"id": 2, "launch_id": "b"}],
        payloads=[
            {"id": "p", "launch_id": "a", "mass_kg": 5.0},
            {"id": "q", "launch_id": "b"},
        ],
        launch_feed=feed([launch_record("z", "Taken")]),
    )
    output_dir = tmp_path / "out"
    cascade_launch_deletes(spark, input_dir, str(output_dir))

    assert columns(read_rows(output_dir, "launches"), "id") == [("b",)]
    assert columns(read_rows(output_dir, "launch_cores"), "id") == [(2,)]
    payloads = columns(read_rows(output_dir, "payloads"), "id", "launch_id", "mass_kg")
    assert sorted(payloads) == [("p", None, 5.0), ("q", "b", None)]


def test_payloads_are_relinked_to_replacement_launch(spark, tmp_path):
    launch_ids = ("renamed", "new id", "lost", "untouched")
    records = [
        launch_record("renamed", "Another name"),
        launch_record("heir", "Name of new id"),
        launch_record("passing", "Name of lost"),
        launch_record("passing", "Moved on"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        launches=[launch(launch_id) for launch_id in launch_ids],
        payloads=[
            {"name": launch_id, "launch_id": launch_id}
            for launch_id in (*launch_ids, None)
        ],
        launch_feed=feed(records),
    )
    relink_payloads(spark, input_dir, str(tmp_path / "out"))

    assert dict(
        columns(read_rows(tmp_path / "out", "payloads"), "name", "launch_id")
    ) == {
        "renamed": "renamed",
        "new id": "heir",
        "lost": None,
        "untouched": "untouched",
        None: None,
    }
