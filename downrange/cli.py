"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.jobs import all_jobs
from downrange.plans.ingest.loader import FETCHED_COUNTS, Loader
from downrange.plans.ingest.loads import RefusedBatchError, load_from_endpoints
from downrange.plans.ingest.skips import SKIP_REASON_BY_COUNTER
from downrange.plans.quality.gate import IntegrityError
from downrange.plans.reports.adhoc import run_sql
from downrange.plans.reports.headline import RANKING_LIMIT, write_reports
from downrange.session import build_session
from downrange.sources.feeds import FEEDS
from downrange.sources.store import Store
from downrange.sources.tables import MissingTableError, WithFeeds, write_table
from downrange.streaming.live import Pace
from downrange.workspace import new_scratch_path, temporary_steps


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except (
        MissingTableError,
        RefusedBatchError,
        IntegrityError,
        AnalysisException,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="downrange", description="Launch data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    source_help = (
        "a folder of tables, a store that a load has written, or a stream's output"
    )

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("store", help="the store to load into; created if missing")
    for feed in FEEDS:
        refresh.add_argument(f"--{feed.name}", required=True, nargs="+", metavar="URL")
    refresh.add_argument("--output", help="a new folder for the reports")

    history = add_command("history", _history)
    history.add_argument("store")

    skips = add_command("skips", _skips)
    skips.add_argument("store")
    skips.add_argument(
        "--retry", action="store_true", help="first load those that now can be"
    )

    report = add_command("report", _report)
    report.add_argument("source", help=source_help)
    report.add_argument("--output", help="a new folder for the reports")

    sql = add_command("sql", _sql)
    sql.add_argument("source", help=source_help)
    sql.add_argument("statement")
    sql.add_argument("--output", help="a folder in which to save the whole result")

    run = add_command("run", _run)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("source", help=source_help)
    run.add_argument(
        "--feeds", help="the folder of the feeds, if they are not in the source"
    )
    run.add_argument(
        "--output", help="the folder for what the job writes, or for its result"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )

    add_command("jobs", _jobs)
    return parser


def _refresh(arguments: argparse.Namespace) -> None:
    """Fetch the pages of the three feeds, load them and print the reports."""
    spark = build_session()
    pages = [
        (feed.name, url) for feed in FEEDS for url in getattr(arguments, feed.name)
    ]
    endpoints_df = spark.createDataFrame(
        [(response_id, *page) for response_id, page in enumerate(pages)],
        "response_id BIGINT, feed STRING, url STRING",
    )
    tables_dir = load_from_endpoints(endpoints_df, arguments.store)
    ledger_df = Loader(spark, arguments.store).ledger()
    latest_batch_df = ledger_df.orderBy(F.desc("batch_id")).limit(1)
    _show(latest_batch_df.select("batch_id", *FETCHED_COUNTS, *SKIP_REASON_BY_COUNTER))
    _print_reports(spark, tables_dir, arguments.output)


def _history(arguments: argparse.Namespace) -> None:
    """List the newest batches of a store, each with the folder of the tables after its commit."""
    history_df = Loader(build_session(), arguments.store).history()
    sorted_history_df = history_df.orderBy(F.desc("commit"), F.desc("batch_id"))
    columns = (
        "batch_id",
        *FETCHED_COUNTS,
        "accepted",
        "reasons",
        "folder",
        *SKIP_REASON_BY_COUNTER,
    )
    sorted_history_df.select(*columns).show(truncate=False)


def _skips(arguments: argparse.Namespace) -> None:
    """Count the payloads that all loads of a store have skipped, and list the newest."""
    loader = Loader(build_session(), arguments.store)
    if arguments.retry:
        loader.retry_skipped()
    _show(
        loader.skips().groupBy("reason", "outcome").count().orderBy("reason", "outcome")
    )
    sorted_skips_df = loader.skips().orderBy(F.desc("position"))
    _show(
        sorted_skips_df.select(
            "batch_id", "payload_id", "launch_id", "reason", "outcome"
        )
    )


def _report(arguments: argparse.Namespace) -> None:
    """Write and print the four headline reports and the chart slices."""
    spark = build_session()
    _print_reports(
        spark, _resolve_tables_dir(spark, arguments.source), arguments.output
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Answer a SQL statement over the five tables."""
    spark = build_session()
    result = run_sql(
        spark, _resolve_tables_dir(spark, arguments.source), arguments.statement
    )
    _show(
        write_table(result, arguments.output, "result") if arguments.output else result
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run one job by name and print the start of its result."""
    job = all_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"output": arguments.output} if "output" in parameters else {}
    if arguments.every:
        if "pace" not in parameters or not arguments.output:
            raise argparse.ArgumentTypeError(
                "--every needs a streaming job and --output"
            )
        job_kwargs["pace"] = Pace(interval=arguments.every)
    spark = build_session()
    tables_dir = _resolve_tables_dir(spark, arguments.source)
    with temporary_steps(spark):
        result = job(
            spark, WithFeeds(tables_dir, arguments.feeds or tables_dir), **job_kwargs
        )
        if arguments.output and "output" not in parameters:
            result = write_table(result, arguments.output, arguments.job)
        _show(result)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs with their purposes."""
    for module, jobs in groupby(all_jobs().values(), key=lambda job: job.__module__):
        print(module)
        for job in jobs:
            print(f"  {job.__name__:30}{job.__doc__.splitlines()[0]}")


def _resolve_tables_dir(spark: SparkSession, source: str) -> str:
    commit = Store(spark, source).latest()
    return (
        Loader(spark, source).tables_folder()
        if commit and "tables" in commit.facts
        else source
    )


def _print_reports(spark: SparkSession, tables_dir: str, output: str | None) -> None:
    output = output or new_scratch_path(spark, "reports")
    for name, report_df in write_reports(spark, tables_dir, output).items():
        sort_exprs = {
            "is_other": F.asc("is_other"),
            "payload_count": F.desc("payload_count"),
        }
        sort_keys = [
            key for column, key in sort_exprs.items() if column in report_df.columns
        ]
        print(name)
        _show(report_df.orderBy(*sort_keys, report_df.columns[0]))
    print(f"Reports written to {output}")


def _show(df: DataFrame) -> None:
    df.show(RANKING_LIMIT, truncate=80)
