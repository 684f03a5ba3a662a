"""Test incremental loads into an existing store, and store maintenance."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from downrange.cli import main
from downrange.plans.ingest import merges
from downrange.plans.ingest.export import export_feeds
from downrange.plans.ingest.loader import GROWN, Loader
from downrange.plans.ingest.loads import (
    dry_run_load,
    load_feeds,
    load_for_lookups,
    refresh_store,
    retry_skipped_payloads,
    year_lookup,
)
from downrange.plans.ingest.tidy import tidy_store
from downrange.schemas import STORED_TABLES
from downrange.sources.feeds import FEEDS, read_feeds
from downrange.sources.store import Store
from downrange.sources.tables import WithFeeds
from tests.support.compare import assert_same_rows
from tests.support.store_model import StoreModel
from tests.support.tables import feed, launch, launch_record, read_rows, write_tables


def stored(loader, table, *columns):
    rows = read_rows(loader.tables_folder(), table)
    return sorted((tuple(row[column] for column in columns) for row in rows), key=repr)


def write_and_load_feeds(spark, loader, folder, **feeds):
    loader.load_batches(read_feeds(spark, write_tables(folder, **feeds)))


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    """Path to a store loaded with two records per feed, with sequence numbers 1 and 2."""
    folder = tmp_path_factory.mktemp("first")
    loader = Loader(spark, folder / "store")
    write_and_load_feeds(
        spark,
        loader,
        folder / "in",
        rocket_feed=feed([{"id": name, "name": name} for name in "ab"]),
        launch_feed=feed([launch_record("a"), launch_record("b")]),
        payload_feed=feed([{"id": name, "launch": "a"} for name in "ab"]),
    )
    return folder / "store"


def test_loads_late_batch_and_reports_batch_with_appended_records(spark, tmp_path):
    row1, row2, row3 = feed(*([launch_record(name)] for name in "abc"))
    loader = Loader(spark, tmp_path / "store")
    write_and_load_feeds(spark, loader, tmp_path / "first", launch_feed=[row1, row3])
    appended_row = row3 | {"seq": 4, "doc": json.dumps(launch_record("d"))}
    for folder in ("second", "third"):
        write_and_load_feeds(
            spark,
            loader,
            tmp_path / folder,
            launch_feed=[row1, row2, row3, appended_row],
        )

    assert stored(loader, "launches", "id") == [("a",), ("b",), ("c",)]
    ledger = loader.ledger().select("commit", "batch_id", "reasons").collect()
    assert sorted(ledger) == [(1, 1, []), (1, 3, []), (2, 2, []), (2, 3, [GROWN])]


def test_incremental_load_sets_seq_only_on_new_rows_and_reuses_unchanged_tables(
    spark, tmp_path
):
    store_path = str(tmp_path / "store")
    launches = feed([launch_record("a")])
    payloads = feed([{"id": "p", "launch": "a"}])
    initial_folder = write_tables(
        tmp_path / "p", launch_feed=launches, payload_feed=payloads
    )
    load_feeds(spark, initial_folder, store_path)
    for batch_id, name in ((2, "q"), (3, "r")):
        payloads = feed(*[[]] * (batch_id - 1), [{"id": name, "launch": "a"}])
        result_df = load_feeds(
            spark, write_tables(tmp_path / name, payload_feed=payloads), store_path
        )

    assert sorted(result_df.select("table_name", "row_id", "seq").collect()) == [
        ("launch_dates", "a", None),
        ("launches", "a", None),
        ("payloads", "p", None),
        ("payloads", "q", None),
        ("payloads", "r", 1),
    ]
    assert len(list(Path(store_path).glob("versions/*/launches.parquet"))) == 1


def test_dry_run_on_existing_store_reports_rejected_batch(
    spark, first_load, tmp_path, capsys
):
    feeds_folder = write_tables(
        tmp_path, launch_feed=feed([launch_record("c"), {"id": "nameless"}])
    )
    folder = WithFeeds(Loader(spark, first_load).tables_folder(), feeds_folder)
    assert dry_run_load(spark, folder).collect() == [(1, "launches", 2, 2, 0, 0, 0)]

    assert (
        main(["run", "launch_changes", str(first_load), "--feeds", feeds_folder]) == 0
    )
    assert "|c|1|new|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("table", ["rockets", "launches", "launch_dates", "payloads"])
def test_upsert_returns_null_seq_for_existing_rows(spark, first_load, tmp_path, table):
    upsert = getattr(merges, f"upsert_{table}")
    feeds_folder = write_tables(
        tmp_path,
        rocket_feed=feed([{"id": "c", "name": "c"}]),
        launch_feed=feed([launch_record("c")]),
        payload_feed=feed([{"id": "c", "launch": "a"}]),
    )
    rows = upsert(
        spark, WithFeeds(Loader(spark, first_load).tables_folder(), feeds_folder)
    ).collect()
    assert sorted((row[0], row.seq) for row in rows) == [
        ("a", None),
        ("b", None),
        ("c", 1),
    ]


def test_skipped_payloads_persist_across_commits_and_can_be_retried(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in",
        launch_feed=feed([launch_record("here")], [launch_record("late")]),
        payload_feed=feed(
            [
                {"id": "resent", "launch": "late"},
                {"id": "twice", "launch": "late", "name": "old"},
                {"id": "twice", "launch": "late", "name": "new"},
                {"id": "moved", "launch": "here"},
                {"id": "moved", "launch": "late"},
                {"launch": "late"},
            ],
            [
                {"id": "resent", "launch": "here"},
                {"id": "lost", "launch": "never"},
                {"id": "none"},
            ],
        ),
    )
    loader = Loader(spark, tmp_path / "store")
    loader.load_batches(read_feeds(spark, folder), per_commit=1)
    outcomes_df = retry_skipped_payloads(spark, folder, str(tmp_path / "store"))

    assert sorted(outcomes_df.collect()) == [
        (1, 1, "resent", "late", "missing_launch", "outdated"),
        (2, 1, "twice", "late", "missing_launch", "outdated"),
        (3, 1, "twice", "late", "missing_launch", "recovered"),
        (5, 1, "moved", "late", "missing_launch", "recovered"),
        (6, 1, None, "late", "missing_launch", "recovered"),
        (8, 2, "lost", "never", "missing_launch", "still_skipped"),
        (9, 2, "none", None, "null_launch_id", "still_skipped"),
    ]
    assert stored(loader, "payloads", "id", "launch_id", "name") == [
        ("moved", "late", None),
        ("resent", "here", None),
        ("twice", "late", "new"),
        (None, "late", None),
    ]
    loader.retry_skipped()
    assert Store(spark, tmp_path / "store").latest().number == 3


def test_refresh_matches_sequential_reference_model(
    spark, awkward_tables, any_size, tmp_path
):
    docs = defaultdict(list)
    for source in FEEDS:
        for row in sorted(
            read_rows(awkward_tables, source.table.name), key=lambda row: row["seq"]
        ):
            docs[row["batch_id"], source.name].append(_object_or_empty(row["doc"]))
    pages = [
        (run_id, name, 200, f"[{','.join(texts)}]")
        for (run_id, name), texts in docs.items()
    ]
    # Synthetic responses: an empty feed, a failed request and a truncated body.
    pages += [
        (91, "rockets", 200, "[]"),
        (92, "rockets", 503, "[]"),
        (93, "launches", 200, "[{"),
    ]
    columns = ("response_id", "run_id", "feed", "http_status", "body")
    responses = [
        dict(zip(columns, (response_id, *page)))
        for response_id, page in enumerate(pages)
    ]
    random.Random(1).shuffle(responses)
    folder = WithFeeds(
        awkward_tables, write_tables(tmp_path / "in", feed_responses=responses)
    )

    model, expected = StoreModel(awkward_tables), []
    for run_id, status, launches, _, payloads, _ in model.ledger:
        counts = [len(docs[run_id, source.name]) for source in FEEDS]
        no_launch_id_count = sum(
            not json.loads(doc).get("launch") for doc in docs[run_id, "payloads"]
        )
        counts += [
            no_launch_id_count,
            model.skips_per_batch[run_id] - no_launch_id_count,
        ]
        totals = (launches, payloads, model.unlinked_after[run_id])
        expected.append(
            (run_id, status, *(counts if status == "loaded" else [None] * 5), *totals)
        )
    expected += [(91, "loaded", *[0] * 5, *totals)]
    expected += [(run_id, "refused", *[None] * 5, *totals) for run_id in (92, 93)]

    assert_same_rows(
        refresh_store(spark, folder, str(tmp_path / "store")).collect(), expected
    )
    reasons_df = (
        Loader(spark, tmp_path / "store")
        .ledger()
        .where("batch_id > 91")
        .select("reasons")
    )
    assert sorted(reasons_df.collect()) == [(["bad_json"],), (["http_error"],)]


def _object_or_empty(doc):
    try:
        return doc if isinstance(json.loads(doc), dict) else "{}"
    except ValueError:
        return "{}"


def test_load_partitions_and_sorts_tables_for_lookups(spark, awkward_tables, tmp_path):
    tables = StoreModel(awkward_tables).tables
    expected = {}
    rocket_ids = {row["id"] for row in tables["rockets"]} - {None}
    result = load_for_lookups(spark, awkward_tables, str(tmp_path)).collect()
    folder = Path(Loader(spark, tmp_path).tables_folder())
    dates = read_rows(folder, "launch_dates")
    static_fire_keys = {
        row["launch_id"] for row in dates if row["static_fire_date_unix"] is not None
    }
    for year in {row["year"] for row in tables["launches"]}:
        launches = [row for row in tables["launches"] if row["year"] == year]
        timestamps = {row["date_unix"] for row in launches} - {None}
        launch_ids = {row["id"] for row in launches}
        expected[year] = (
            year,
            len(launches),
            min(timestamps, default=None),
            max(timestamps, default=None),
            len({row["rocket"] for row in launches} & rocket_ids),
            sum(row["date_key"] in static_fire_keys for row in launches),
            sum(row["launch_id"] in launch_ids for row in tables["launch_cores"]),
            sum(row["launch_id"] in launch_ids for row in tables["payloads"]),
        )
    assert_same_rows(result, expected.values())

    for file in [
        *folder.glob("launch*/**/part-*.parquet"),
        *folder.glob("pay*/part-*.parquet"),
    ]:
        sort_column = (
            "date_unix" if file.parent.name.startswith("year=") else "launch_id"
        )
        values = (
            pq.ParquetFile(file)
            .read([sort_column])[sort_column]
            .drop_null()
            .to_pylist()
        )
        assert values == sorted(values)
        if sort_column == "date_unix" and file.parent.name != "year=2018":
            # Corrupt the file so the lookup fails unless this partition is pruned.
            file.write_text("no Parquet")
    assert year_lookup(spark, str(folder), year=2018).collect() == [expected[2018]]


def test_tidy_store_deduplicates_payloads_per_launch_and_removes_orphaned_dates(
    spark, tmp_path
):
    def make_payloads(name, *launch_ids, **columns):
        return [
            {"name": name, "launch_id": launch_id, **columns}
            for launch_id in launch_ids
        ]

    folder = write_tables(
        tmp_path / "in",
        launches=[launch("a"), launch("b", date_key="key")],
        launch_dates=[{"launch_id": name} for name in ("a", "b", "key", "gone")],
        payloads=[
            *make_payloads("linked", "a", "a", "b", None),
            *make_payloads("loose", None, None, None),
            *make_payloads("named", None, None, id="p"),
        ],
    )
    removed = tidy_store(spark, folder, str(tmp_path / "out")).collect()
    assert Counter(map(tuple, removed)) == {
        ("launch_dates", "gone", None): 1,
        ("payloads", "a", "linked"): 1,
        ("payloads", None, "linked"): 1,
        ("payloads", None, "loose"): 2,
    }
    retained = {
        name: read_rows(tmp_path / "out", name) for name in ("launch_dates", "payloads")
    }
    for name, rows in retained.items():
        all_rows = rows + read_rows(tmp_path / "out", f"removed_{name}")
        assert sorted(all_rows, key=repr) == sorted(read_rows(folder, name), key=repr)
    cleaned_folder = write_tables(
        tmp_path / "again", launches=read_rows(folder, "launches"), **retained
    )
    assert tidy_store(spark, cleaned_folder).isEmpty()


def test_exported_feeds_round_trip(spark, sample_data, tmp_path):
    source_folder = str(sample_data / "sf0.001")
    export_feeds(spark, source_folder, str(tmp_path / "export"))
    cli_args = ["refresh", str(tmp_path / "store")]
    for source in FEEDS:
        files = (tmp_path / "export/bodies").rglob(f"{source.name}.*.json")
        cli_args += [f"--{source.name}", *(file.as_uri() for file in files)]
    assert main(cli_args) == 0

    loaded_folder = Loader(spark, tmp_path / "store").tables_folder()
    # Date rows and payloads without a matching launch cannot be reloaded.
    launch_ids = {row["id"] for row in read_rows(source_folder, "launches")}
    for table in STORED_TABLES:
        columns = [
            name
            for name in table.columns
            if (table.name, name) != ("launch_cores", "id")
        ]
        expected, actual = (
            [
                [_normalize_column_value(row[name], name) for name in columns]
                for row in read_rows(folder, table.name)
                if "launch_id" not in row or row["launch_id"] in launch_ids
            ]
            for folder in (source_folder, loaded_folder)
        )
        assert_same_rows(actual, expected)


def _normalize_column_value(value, column):
    if not column.endswith("_json"):
        return value
    expected_type = dict if column == "dragon_json" else list
    try:
        parsed = json.loads(value or "")
    except ValueError:
        parsed = None
    return json.dumps(parsed if isinstance(parsed, expected_type) else expected_type())


def test_exported_record_has_explicit_nulls_and_ordered_cores(spark, tmp_path):
    cores = [(9, "last"), (2, "first"), (5, None)]
    folder = write_tables(
        tmp_path,
        rockets=[
            {
                "name": 'The "One"',
                "active": 1,
                "mass_kg": float("inf"),
                "height_meters": 7.5,
            }
        ],
        launches=[launch("a", crew_json="[{", ships_json=' ["s"] '), launch("b")],
        launch_cores=[
            {"id": row_id, "launch_id": "a", "core_id": core} for row_id, core in cores
        ],
        payloads=[{"dragon_json": "[]"}] * 2,
    )
    launch_a, launch_b, payload, duplicate, rocket = sorted(
        export_feeds(spark, folder).collect()
    )

    assert [row.core_ids for row in (launch_a, launch_b, rocket)] == [
        ["first", "last"],
        [],
        None,
    ]
    assert payload == duplicate and json.loads(payload.doc)["dragon"] == {}
    expected = {
        "crew": [],
        "ships": ["s"],
        "date_utc": None,
        "window": None,
        "upcoming": False,
    }
    assert expected.items() <= json.loads(launch_a.doc).items()
    expected = {
        "name": 'The "One"',
        "mass": {"kg": None},
        "height": {"meters": 7.5},
        "id": None,
    }
    assert expected.items() <= json.loads(rocket.doc).items()


def test_empty_tables_can_be_exported_refreshed_and_retried(
    spark, empty_tables, tmp_path
):
    for job in (export_feeds, refresh_store, retry_skipped_payloads):
        assert job(spark, empty_tables, str(tmp_path / job.__name__)).isEmpty()
    assert [file.read_text() for file in tmp_path.glob("export_feeds/**/*.json")] == [
        "[]"
    ] * 3
