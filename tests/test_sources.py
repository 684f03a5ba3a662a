"""Test fetching, landing, the store and the checkpoint directory with fake endpoints and bodies."""

import time
from http.client import HTTPResponse
from io import BytesIO
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest

from downrange.plans.ingest.responses import fetch_responses, land_and_split
from downrange.plans.reports.headline import report_run
from downrange.sources.endpoints import fetch
from downrange.sources.landing import (
    write_landing_files,
    read_bodies,
    split_arrays,
    find_unreadable_responses,
)
from downrange.sources.store import Store
from downrange.sources.tables import MissingTableError, write_table
from downrange.workspace import (
    materialize,
    run_concurrently,
    get_checkpoint_dir,
    temporary_steps,
)


def create_urls_df(spark, *urls):
    rows = [(response_id, "launches", url) for response_id, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "response_id BIGINT, feed STRING, url STRING"
    ).coalesce(1)


def test_valid_bodies_are_saved_unchanged_and_failures_have_null_body(spark, tmp_path):
    valid_body = ' [{"name": "é"},\n null]\n'
    raw_responses = {
        "good": b"HTTP/1.1 200 OK\r\n\r\n" + valid_body.encode(),
        "no records": b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n[]",
        "no body": b"HTTP/1.1 204 No Content\r\n\r\n",
        "object": b"HTTP/1.1 200 OK\r\n\r\n{}",
        "not utf-8": b'HTTP/1.1 200 OK\r\n\r\n["\xff"]',
        "broken off": b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\n[]",
    }

    def fake_urlopen(url, timeout):
        assert timeout == 60
        if url == "busy":
            raise HTTPError(url, 503, "busy", None, BytesIO(b"[]"))
        if url not in raw_responses:
            raise URLError("unreachable")
        response = HTTPResponse(
            SimpleNamespace(makefile=lambda mode: BytesIO(raw_responses[url]))
        )
        response.begin()
        return response

    responses_df = fetch_responses(
        create_urls_df(spark, *raw_responses, "busy", "down"),
        str(tmp_path),
        fake_urlopen,
    )

    assert {
        row.url: (row.outcome, row.records, row.body) for row in responses_df.collect()
    } == {
        "good": ("ok", 2, valid_body),
        "no records": ("ok", 0, "[]"),
        "no body": ("bad_json", None, None),
        "object": ("bad_json", None, None),
        "not utf-8": ("bad_json", None, None),
        "broken off": ("no_answer", None, None),
        "busy": ("http_error", None, None),
        "down": ("no_answer", None, None),
    }
    assert (tmp_path / "answers.parquet/outcome=ok/feed=launches").is_dir()


def test_hanging_request_times_out(spark):
    def hanging_urlopen(url, timeout):
        time.sleep(20)

    start_time = time.monotonic()
    (response,) = fetch(
        create_urls_df(spark, "slow"), hanging_urlopen, timeout=0.2
    ).collect()
    assert time.monotonic() - start_time < 15
    assert (response.http_status, response.error) == (
        None,
        "no complete answer within 0.2 seconds",
    )


def test_default_opener_reads_file_urls_and_handles_invalid_urls(spark, tmp_path):
    (tmp_path / "feed.json").write_text("[1]")
    file_urls = [(tmp_path / name).as_uri() for name in ("feed.json", "absent.json")]
    urls = (*file_urls, "nonsense", None)
    responses_df = (
        fetch(create_urls_df(spark, *urls))
        .orderBy("response_id")
        .select("http_status", "body")
    )
    assert responses_df.collect() == [(200, "[1]"), *[(None, None)] * 3]


def test_landing_preserves_raw_bodies_and_reports_unreadable_responses(spark, tmp_path):
    bodies = ['[{"é": 1}]\r\n', "[]", "", None, '[{"id": 1}, {"id"', "[]", "[]"]
    statuses = [200, 200, 200, 200, 200, 500, None]
    responses_df = spark.createDataFrame(
        [
            (i, -1, "launches", *response)
            for i, response in enumerate(zip(statuses, bodies))
        ],
        "response_id BIGINT, run_id BIGINT, feed STRING, http_status INT, body STRING",
    )
    output = tmp_path / "with space"
    arrays_df, failed_df = land_and_split(responses_df.coalesce(2), str(output))

    assert dict(arrays_df.select("response_id", "docs").collect()) == {
        0: ['{"é":1}'],
        1: [],
    }
    assert dict(failed_df.select("response_id", "reason").collect()) == {
        **dict.fromkeys([2, 3, 4], "bad_json"),
        5: "http_error",
        6: "no_answer",
    }
    (landing_file,) = output.rglob("launches.-1.0.json")
    assert landing_file.read_bytes() == bodies[0].encode()


def test_missing_file_is_reported_and_unexpected_file_is_ignored(spark, tmp_path):
    responses_df = spark.range(2).selectExpr(
        "id AS response_id",
        "1L AS run_id",
        "'rockets' AS feed",
        "200 AS http_status",
        "'[]' body",
    )
    write_landing_files(responses_df, str(tmp_path))
    (file,) = tmp_path.rglob("rockets.1.0.json")
    file.rename(file.with_name("rockets.1.7.json"))

    arrays_df = split_arrays(read_bodies(spark, str(tmp_path)))
    assert arrays_df.select("response_id").collect() == [(1,)]
    assert find_unreadable_responses(str(tmp_path), arrays_df).select(
        "response_id"
    ).collect() == [(0,)]


def test_store_returns_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.latest() is None
    for commit_number in range(1, 10):
        previous_commit = store.latest()
        store.publish(previous_commit, note=commit_number)
        assert store.latest().facts == {"note": commit_number}

    with pytest.raises(FileExistsError):
        store.publish(previous_commit, note="late")
    assert sorted(store.history("note: INT").collect()) == [
        (n, n) for n in range(1, 10)
    ]


def test_existing_table_is_never_overwritten(spark, tmp_path):
    written_df = write_table(spark.range(3), tmp_path, "numbers")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), tmp_path, "numbers")
    assert written_df.count() == 3


def test_reports_raise_actionable_error_for_missing_store(spark, tmp_path):
    with pytest.raises(
        MissingTableError, match="no table 'launches'.*run a load first"
    ):
        report_run(spark, str(tmp_path / "absent"), str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_steps_removes_only_files_created_in_scope(spark):
    def materialize_step():
        (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        return Path(file.removeprefix("file://"))

    persistent_file = materialize_step()
    with temporary_steps(spark):
        temp_files = [
            materialize_step(),
            *run_concurrently(spark, materialize_step, materialize_step),
        ]
        assert all(file.exists() for file in temp_files)
    assert persistent_file.exists() and materialize_step().exists()
    assert not any(file.exists() for file in temp_files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
