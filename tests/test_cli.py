"""Test the CLI end to end, from synthetic feed files to printed reports."""

import json

import pytest

from downrange.cli import main
from downrange.plans.reports.headline import avg_days_between_reuses
from tests.support.tables import launch_record, read_rows

DAY = 86_400


@pytest.fixture
def feed_files(tmp_path):
    flights = [("a", 0, False), ("b", 10 * DAY, True), ("c", 40 * DAY, True)]
    feeds = {
        "rockets": [{"id": "r", "name": "Alpha"}],
        "launches": [
            launch_record(
                launch_id,
                date_utc="2019-01-01",
                date_unix=ts,
                success=success,
                cores=[{"core": "c1"}],
            )
            for launch_id, ts, success in flights
        ],
        "payloads": [{"id": "p", "launch": "a", "manufacturers": [" Acme ", "ACME"]}],
    }
    for name, records in feeds.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(records))
    return [f"--{name}={(tmp_path / f'{name}.json').as_uri()}" for name in feeds]


def read_stdout_without_spaces(capsys):
    return capsys.readouterr().out.replace(" ", "")


def test_refresh_outputs_reports_and_malformed_feed_leaves_store_unchanged(
    spark, feed_files, tmp_path, capsys
):
    store = str(tmp_path / "store")
    assert (
        main(["refresh", store, *feed_files, "--output", str(tmp_path / "reports")])
        == 0
    )
    output = read_stdout_without_spaces(capsys)
    assert "|2019|1|2|3|33.33|" in output
    assert "|20.0|" in output
    assert read_rows(tmp_path / "reports", "manufacturer_share") == [
        {
            "manufacturer": "acme",
            "payload_count": 2,
            "share_pct": 100.0,
            "is_other": False,
        }
    ]

    (tmp_path / "launches.json").write_text(json.dumps([launch_record("d")]))
    (tmp_path / "payloads.json").write_text('[{"id": "cut off')
    assert main(["refresh", store, *feed_files]) == 1
    assert "Batch 2 was refused: payloads: bad_json" in capsys.readouterr().err

    assert main(["sql", store, "SELECT count(*) AS launches FROM launches"]) == 0
    assert "|3|" in read_stdout_without_spaces(capsys)

    assert main(["history", store]) == 0
    assert f"|1|1|3|1|true|[]|{store}/versions/" in read_stdout_without_spaces(capsys)


def test_refresh_reports_skipped_payloads_and_retry_recovers_them(
    spark, feed_files, tmp_path, capsys
):
    store = str(tmp_path / "store")
    payloads = [{"id": "p"}, {"id": "q", "launch": "d"}, {"id": "r", "launch": "e"}]
    (tmp_path / "payloads.json").write_text(json.dumps(payloads))
    assert main(["refresh", store, *feed_files]) == 0
    output = read_stdout_without_spaces(capsys)
    assert "|skipped_null|skipped_missing|" in output and "|1|1|3|3|1|2|" in output

    (tmp_path / "launches.json").write_text(json.dumps([launch_record("d")]))
    (tmp_path / "payloads.json").write_text("[]")
    assert main(["refresh", store, *feed_files]) == 0
    assert main(["skips", store, "--retry"]) == 0
    assert "|1|q|d|missing_launch|recovered|" in read_stdout_without_spaces(capsys)


def test_later_feed_pages_overwrite_earlier_records(
    spark, feed_files, tmp_path, capsys
):
    pages = [tmp_path / "second.json", tmp_path / "first.json"]
    for page, name in zip(pages, ["Old name", "New name"]):
        page.write_text(json.dumps([launch_record("a", name)]))
    store, (rockets_arg, _, payloads_arg) = str(tmp_path / "store"), feed_files
    launches_args = ["--launches", *(page.as_uri() for page in pages)]

    assert main(["refresh", store, rockets_arg, payloads_arg, *launches_args]) == 0
    assert main(["sql", store, "SELECT id, name FROM launches"]) == 0
    assert "|a|Newname|" in read_stdout_without_spaces(capsys)


def test_run_writes_job_output(spark, sample_data, tmp_path):
    folder = str(sample_data / "sf0.001")
    assert main(["run", "overall_failure_rate", folder, "--output", str(tmp_path)]) == 0
    (row,) = read_rows(tmp_path, "overall_failure_rate")
    assert row["failures"] + row["successes"] == row["total"] > 0


def test_missing_store_fails_without_traceback(spark, tmp_path, capsys):
    assert main(["report", str(tmp_path)]) == 1
    assert "run a load first" in capsys.readouterr().err


def test_ad_hoc_sql_reproduces_report(spark, sample_data, capsys):
    folder = str(sample_data / "sf0.001")
    statement = """
        WITH waits AS (
            SELECT lead(date_unix) OVER (PARTITION BY core_id ORDER BY date_unix) - date_unix AS s
            FROM launches JOIN launch_cores ON launch_id = launches.id
        )
        SELECT round(avg(s) / 86400, 2) FROM waits"""
    assert main(["sql", folder, statement]) == 0
    assert (
        f"|{avg_days_between_reuses(spark, folder).first()[0]}|"
        in read_stdout_without_spaces(capsys)
    )

    assert main(["sql", folder, "SELECT altitude FROM launches"]) == 1
    assert "`altitude` cannot be resolved" in capsys.readouterr().err


def test_batch_job_rejects_trigger_interval(tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "top_customers", str(tmp_path), "--every", "1 minute"])


def test_jobs_command_lists_names_and_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "top_customersRankallcustomers" in read_stdout_without_spaces(capsys)
