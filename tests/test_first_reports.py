"""End-to-end tests from feed to report on two synthetic batches, with hand-computed results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from downrange.plans.ingest.loader import Loader
from downrange.plans.reports import headline
from downrange.sources.feeds import read_feeds
from tests.support.tables import feed, launch_record, read_rows, write_tables


def flight(number, date_utc, date_unix, precision, success, cores, **fields):
    cores = [core and {"core": core} for core in cores]
    date_fields = {
        "date_utc": date_utc,
        "date_unix": date_unix,
        "date_precision": precision,
    }
    return launch_record(
        f"L{number}", success=success, cores=cores, **date_fields, **fields
    )


def payload(number, launch_id, manufacturers=None, customers=None, **fields):
    list_fields = {"manufacturers": manufacturers, "customers": customers}
    return {"id": f"p{number}", "launch": launch_id, **list_fields, **fields}


FEEDS = {
    "rocket_feed": feed(
        [
            {"id": "r1", "name": "Alpha", "height": {"meters": 70}},
            {"id": "r2", "name": "Beta"},
        ],
        [{"id": "r3", "name": "Beta"}, {"id": "r3", "name": "Gamma", "height": None}],
    ),
    "launch_feed": feed(
        [
            flight(1, "2019-01-01T00:00:00.000Z", 1546300800, "hour", False, ["c1"]),
            flight(
                2, "2019-01-11", 1547164800, "DAY", True, ["c1", "c2"], auto_update=None
            ),
            flight(
                3,
                "2019-02-10",
                1549756800,
                "month",
                True,
                ["c1", None],
                auto_update=False,
            ),
            flight(
                4,
                "2020-01-11T06:00:00.000Z",
                1578722400,
                "quarter",
                True,
                ["c2"],
                rocket="r9",
            ),
            flight(5, "2020-02-10", 1581292800, "day", False, [None], upcoming=True),
            flight(6, "junk", None, "day", False, ["c1"]),
            flight(7, "2020-03-01", 1583020800, None, None, []),
        ],
        [
            launch_record("L1", cores=[]),
            launch_record("L8", "Name of L2", upcoming=True, cores=[{"core": "c3"}]),
            launch_record("L8", "Name of L2", upcoming=True, cores=[{"core": "c2"}]),
        ],
    ),
    "payload_feed": feed(
        [
            payload(
                1, "L1", [" Acme ", "ACME"], ["Agency (A)"], dragon={"capsule": None}
            ),
            payload(2, "L2", ["Borealis", "", " ", None], ["agency (a)", "Agency"]),
            payload(3, "L3", ["étoile", "ÉTOILE"]),
            *(
                payload(n, launch, ["Ghost"])
                for n, launch in ((4, None), (5, ""), (6, "L9"))
            ),
        ],
        [payload(7, "L4"), payload(7, "L9"), payload(2, "L2", ["Changed"])],
    ),
}
EXPECTED_YEAR_ROWS = [
    (None, 1, 0, 1, 100.0),
    (2019, 1, 2, 3, 33.33),
    (2020, 0, 1, 1, 0.0),
]
EXPECTED_MANUFACTURER_ROWS = [
    ("acme", 2),
    ("borealis", 1),
    ("Étoile", 1),
    ("étoile", 1),
]
EXPECTED_CUSTOMER_ROWS = [("agency (a)", 2), ("agency", 1)]


@pytest.fixture(scope="module")
def after_batch(spark, tmp_path_factory):
    """Map each batch ID to the directory holding the table snapshot after that batch."""
    base_dir = tmp_path_factory.mktemp("first_reports")
    loader = Loader(spark, base_dir / "store")
    loader.load_batches(
        read_feeds(spark, write_tables(base_dir / "in", **FEEDS)), per_commit=1
    )
    return dict(loader.history().select("batch_id", "folder").collect())


def values(folder, table, *columns):
    return sorted(
        tuple(row[column] for column in columns) for row in read_rows(folder, table)
    )


def test_table_contents_after_first_batch(after_batch):
    folder = after_batch[1]
    assert values(folder, "launches", "id", "year", "month", "day", "auto_update") == [
        ("L1", 2019, 1, 1, 1),
        ("L2", 2019, 1, 11, None),
        ("L3", 2019, 2, None, 0),
        ("L4", 2020, None, None, 1),
        ("L5", 2020, 2, 10, 1),
        ("L6", None, None, None, 1),
        ("L7", 2020, None, None, 1),
    ]
    assert values(folder, "launch_cores", "id") == [(number,) for number in range(1, 9)]
    expected_dragon_json = [("p1", '{"capsule":null}'), ("p2", "{}"), ("p3", "{}")]
    assert values(folder, "payloads", "id", "dragon_json") == expected_dragon_json
    assert ("p3", "[]") in values(folder, "payloads", "id", "customers_json")
    expected_skips = [
        ("p4", "null_launch_id"),
        ("p5", "null_launch_id"),
        ("p6", "missing_launch"),
    ]
    assert values(folder, "skipped_payloads", "payload_id", "reason") == expected_skips


def test_table_contents_after_second_batch(spark, after_batch):
    folder = after_batch[2]
    expected_rockets = [("r1", "Alpha", 70.0), ("r3", "Gamma", None)]
    assert values(folder, "rockets", "id", "name", "height_meters") == expected_rockets
    assert values(folder, "launches", "id") == [
        (f"L{n}",) for n in (1, 3, 4, 5, 6, 7, 8)
    ]
    assert len(values(folder, "launch_dates", "launch_id")) == 8
    assert values(folder, "launch_cores", "id") == [(n,) for n in (4, 5, 6, 7, 8, 10)]
    expected_links = [("p1", None), ("p2", None), ("p3", "L3"), ("p7", "L4")]
    assert values(folder, "payloads", "id", "launch_id") == expected_links
    assert (
        headline.top_manufacturers(spark, folder).collect()
        == EXPECTED_MANUFACTURER_ROWS
    )


def test_headline_reports_return_expected_rows_in_order(spark, after_batch):
    folder = after_batch[1]
    assert headline.failure_rate_by_year(spark, folder).collect() == EXPECTED_YEAR_ROWS
    assert headline.overall_failure_rate(spark, folder).collect() == [(2, 3, 5, 40.0)]
    assert headline.avg_days_between_reuses(spark, folder).first() == (192.56,)
    assert headline.avg_days_between_reuses(
        spark, folder, unknown_cores=False
    ).first() == (135.08,)
    assert (
        headline.top_manufacturers(spark, folder).collect()
        == EXPECTED_MANUFACTURER_ROWS
    )
    assert headline.top_customers(spark, folder).collect() == EXPECTED_CUSTOMER_ROWS
    expected_shares = [("agency (a)", 2, 66.7, False), ("agency", 1, 33.3, False)]
    assert headline.customer_share(spark, folder).collect() == expected_shares


def test_written_reports_are_sorted_across_part_files(
    spark, sample_data, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    headline.report_run(spark, str(sample_data / "sf0.01"), str(tmp_path))

    def read_report(name):
        files = sorted(Path(tmp_path, f"{name}.parquet").glob("part-*.parquet"))
        return [
            tuple(row.values())
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]

    years = [year for year, *_ in read_report("failure_rate")]
    assert years == sorted(years, key=lambda year: year or 0)
    for ranking in map(read_report, ("manufacturers", "customers")):
        assert ranking == sorted(ranking, key=lambda row: (-row[1], row[0]))
