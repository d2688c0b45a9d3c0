"""Command-line interface. See ``python -m shelfwork <command> --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock
from shelfwork.delivery.dispatch import TERMINAL_STATUSES, dispatch
from shelfwork.ready_made import discover_queries
from shelfwork.run import Run
from shelfwork.scheduled.catching_up import BACKFILLS, STREAMS, run_backfill, run_stream
from shelfwork.scheduled.runner import JOBS, MAIN_JOBS, run_jobs
from shelfwork.scheduled.settings import Settings
from shelfwork.session import build_session
from shelfwork.sinks.tables import Table
from shelfwork.sinks.versions import find_superseded_folders
from shelfwork.sources.snapshot import stage_snapshot
from shelfwork.sources.sql_reports import run_sql_report
from shelfwork.streaming.feeds import read_feed

log = logging.getLogger("shelfwork")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0 on success, 1 on failure and 2 for bad arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        settings = (
            Settings.from_file(options.settings) if options.settings else Settings()
        )
        zone, run_time = settings.zone, options.run_time
        clock = Clock.at(run_time, zone) if run_time else Clock.now(zone)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    try:
        run = Run.over(build_session(), options.input, clock, options.output)
        options.command(run, settings, options)
    except Exception:
        log.exception("the run of %s failed", clock.run_id)
        return 1
    return 0


def _run(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    run_jobs(run, options.jobs, settings).orderBy("job").show(len(JOBS), truncate=False)


def _dispatch(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    if not settings.transports():
        raise ValueError(
            "the settings have no [mail], [circulation], [supplier] or [pickup]"
        )
    statuses = dispatch(run, settings.transports(), settings.dispatch)
    statuses.groupBy("channel", "status").count().orderBy("channel", "status").show()
    if undelivered_count := statuses.filter(
        ~F.col("status").isin(*TERMINAL_STATUSES)
    ).count():
        raise ConnectionError(f"{undelivered_count} messages are still undelivered")


def _snapshot(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    print(stage_snapshot(run).data_dir)


def _backfill(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    run_backfill(run, options.name, options.since, settings)


def _stream(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    def read_table_feed(table: str) -> DataFrame:
        return read_feed(
            run.spark, table, f"{options.feeds}/{table}", options.files_per_batch
        )

    run_stream(run, options.name, read_table_feed, settings)


def _report(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    report_df = run_sql_report(
        run.tables, options.name, dict(options.parameter), options.folder
    )
    _save_result(run, options.name, report_df)


def _query(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    run_args = {"clock": run.clock, "out_dir": run.out_dir}
    kwargs = {
        name: run_args[name]
        for name in inspect.signature(query).parameters
        if name in run_args
    }
    _save_result(run, options.name, query(run.spark, options.input, **kwargs))


def _save_result(run: Run, name: str, df: DataFrame) -> None:
    table = Table(run.dated_output("results", name))
    table.replace(df, run.clock.run_id)
    print(table.latest().folder.uri)


def _list_superseded(run: Run, settings: Settings, options: argparse.Namespace) -> None:
    for folder in find_superseded_folders(run.output()):
        print(folder.uri)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwork")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, reads_tables: bool = True
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler, input="")
        if reads_tables:
            subparser.add_argument(
                "--input", required=True, help="folder with the source tables"
            )
        subparser.add_argument("--output", required=True, help="folder for all outputs")
        if handler is _dispatch:
            subparser.add_argument(
                "--run-time", required=True, help="ISO 8601, that of the run"
            )
        else:
            subparser.add_argument(
                "--run-time", help="ISO 8601, default now; repeat it to resume"
            )
        subparser.add_argument("--settings", help="TOML file with the jobs' parameters")
        return subparser

    run = add_command("run", _run, "run jobs and record their outcome")
    run.add_argument("--jobs", nargs="+", choices=list(JOBS), default=list(MAIN_JOBS))

    add_command("dispatch", _dispatch, "send the queued messages", reads_tables=False)

    backfill = add_command(
        "backfill", _backfill, "redo a history, or catch up on missed notices"
    )
    backfill.add_argument("name", choices=BACKFILLS)
    backfill.add_argument(
        "--since", required=True, type=date.fromisoformat, help="first run date"
    )

    stream = add_command(
        "stream", _stream, "process what has arrived in a feed since the last time"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--feeds", required=True, help="folder with a subfolder per table"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default all that have arrived"
    )

    query = add_command(
        "query", _query, "run a ready-made query with its default rules, and store it"
    )
    queries = discover_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query.epilog = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in queries.items()
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter

    report = add_command("report", _report, "run a report that is kept as a SQL file")
    report.add_argument("name", help="the file's name without .sql")
    report.add_argument(
        "--folder", help="folder with SQL files, default the bundled ones"
    )
    report.add_argument(
        "--parameter",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    add_command("snapshot", _snapshot, "stage a checked copy of the source tables")
    add_command(
        "superseded",
        _list_superseded,
        "list the folders that can be deleted",
        reads_tables=False,
    )
    return parser
