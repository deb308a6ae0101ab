"""Load, check and report on case notifications.

The exit code is 0 on success, 1 if a check or a report failed, and 2 if the job could not run.
"""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from caseload.catalog import all_queries
from caseload.errors import CaseloadError
from caseload.layout import NOTIFICATIONS, Layout
from caseload.plans.loading import deliveries, full, messages, quarantine, revisions
from caseload.plans.quality import checks
from caseload.plans.reports import publish, runner, severity
from caseload.session import build_session
from caseload.sources import folder
from caseload.sources.files import check_no_path_overlap
from caseload.sources.parquet import read_export, read_table, scan_parquet
from caseload.sources.table import Table
from caseload.streaming import cases, monitors, outcomes
from caseload.streaming.feed import Feed

log = logging.getLogger(__name__)

SUCCESS, FINDINGS, FAILURE = 0, 1, 2
_MAX_DISPLAY_ROWS = 250

STREAMS = {
    "load": cases.load_cases,
    "ingest": cases.ingest_revisions,
    "current": cases.current_cases,
    "severity": outcomes.severity_by_comorbidity,
    "outcomes": outcomes.outcome_changes,
    "overdue": outcomes.overdue_cases,
    "daily": monitors.daily_new_cases,
    "quality": monitors.quality_monitor,
}


def _write_or_show(
    rows: DataFrame, output: str | None = None, name: str | None = None
) -> None:
    """Store a whole result at `output`, or under a name in it; or else print its first rows."""
    if output:
        Table(rows.sparkSession, f"{output}/{name}" if name else output).replace(rows)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _layout_from_args(args: Namespace) -> Layout:
    return replace(
        NOTIFICATIONS,
        max_null_pct=args.max_null_pct,
        protected=(*NOTIFICATIONS.protected, *args.protect),
        extra_date_formats=tuple(args.date_format),
    )


def load(spark: SparkSession, args: Namespace) -> int:
    """Replace the case table with a cleaned export; optionally check it and report on it."""
    if args.quarantine:
        full.load_cases_with_quarantine(
            spark, args.source, args.table, args.quarantine, _layout_from_args(args)
        )
    else:
        full.load_cases(spark, args.source, args.table, _layout_from_args(args))
    if args.report:
        _write_or_show(
            severity.standard_reports(read_table(spark, args.table)),
            args.output,
            "reports",
        )
    return check(spark, args) if args.check else SUCCESS


def load_years(spark: SparkSession, args: Namespace) -> int:
    """Replace the case table with the exports of several years, divided by year."""
    full.load_years(spark, dict(args.exports), args.table)
    return SUCCESS


def deliver(spark: SparkSession, args: Namespace) -> int:
    """Merge the numbered deliveries of an export that the case table does not hold yet."""
    check_no_path_overlap(spark, args.table, *(path for _, path in args.deliveries))
    table = Table(spark, args.table)
    done = deliveries.list_completed_deliveries(table)
    pending = {
        n: read_export(spark, path) for n, path in args.deliveries if n not in done
    }
    deliveries.load_deliveries(table, pending)
    return SUCCESS


def screen(spark: SparkSession, args: Namespace) -> int:
    """Store an export as accepted and quarantined records, the latter with their reasons."""
    check_no_path_overlap(spark, args.table, args.source)
    quarantine.validate_and_store_records(
        scan_parquet(spark, args.source), Table(spark, args.table)
    )
    return SUCCESS


def revise(spark: SparkSession, args: Namespace) -> int:
    """Apply change messages to the case table; by month, only the months that change."""
    table = Table(spark, args.table)
    changes = read_export(spark, args.source)
    divided = revisions.is_partitioned_by_month(table)
    if args.by_month and not divided:
        revisions.write_partitioned_by_month(table.read(), table)
    if args.by_month or divided:
        months = revisions.replace_touched_months(table, changes)
        _write_or_show(months.orderBy(revisions.MONTH_COLUMN), args.output)
    else:
        revisions.upsert_revisions(table, changes)
    return SUCCESS


def audit(spark: SparkSession, args: Namespace) -> int:
    """Show the columns, rows and size of a stored table."""
    _write_or_show(full.audit_table(Table(spark, args.table)), args.output)
    return SUCCESS


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the quality checks on the case table, and name what fails them."""
    verdict = checks.check_table(spark, args.table)
    _write_or_show(verdict.report, args.output, "checks")
    _write_or_show(verdict.offending_labels, args.output, "offending_labels")
    if args.failures:
        _write_or_show(
            checks.find_failing_records(read_table(spark, args.table)), args.failures
        )
    return SUCCESS if verdict.passed else FINDINGS


def report(spark: SparkSession, args: Namespace) -> int:
    """Run SQL files on the case table, by default the city and the national report."""
    files = args.files or runner.STANDARD_REPORT_FILES
    results = runner.run_report_files(
        spark, args.table, files, args.view, args.double_literals
    )
    for result in results:
        print(f"{result.position}. {result.path}: {result.error or result.status}")
        if result.rows is not None:
            name = f"{result.position}_{PurePosixPath(result.path).stem}"
            _write_or_show(result.rows, args.output, name)
    return SUCCESS if all(result.status == "ok" for result in results) else FINDINGS


def release(spark: SparkSession, args: Namespace) -> int:
    """Publish counts with the small ones hidden, or records coarsened until none stands out."""
    job = publish.publish_cases if args.records else publish.publish_counts
    job(read_table(spark, args.table), args.output, args.limit)
    return SUCCESS


def stream(spark: SparkSession, args: Namespace) -> int:
    """Keep a table current from a folder of arriving files, resuming where the last run ended."""
    schema = messages.SCHEMA
    if args.job == "load":
        schema = scan_parquet(spark, args.schema_from or args.source).schema
    feed = Feed(spark, args.source, schema, args.max_files, args.every)
    STREAMS[args.job](feed, args.table).awaitTermination()
    return SUCCESS


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a named query on a data folder; `caseload list` has the names."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args.output)
    return SUCCESS


def _list_queries() -> int:
    for name, function in all_queries().items():
        print(f"{name:32}{inspect.getdoc(function)}")
    return SUCCESS


def _numbered_path(text: str) -> tuple[int, str]:
    number, _, path = text.partition("=")
    if not (number.isdigit() and path):
        raise ArgumentTypeError(f"expected NUMBER=PATH, not {text}")
    return int(number), path


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "caseload", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="Name and describe every query.").set_defaults(
        run=None
    )

    def command(
        run: Callable[[SparkSession, Namespace], int], *paths: str
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        return sub

    def with_results(sub: ArgumentParser, findings: bool = False) -> ArgumentParser:
        sub.add_argument(
            "--output", metavar="PATH", help="store whole results here, not print them"
        )
        if findings:
            sub.add_argument(
                "--failures", metavar="PATH", help="store the failing records here"
            )
        return sub

    sub = with_results(command(load, "source", "table"), findings=True)
    sub.add_argument("--max-null-pct", type=float, default=NOTIFICATIONS.max_null_pct)
    sub.add_argument(
        "--protect", nargs="+", default=[], metavar="COLUMN", help="never drop these"
    )
    sub.add_argument(
        "--date-format", nargs="+", default=[], metavar="PATTERN", help="also try these"
    )
    sub.add_argument(
        "--quarantine", metavar="PATH", help="first set faulty records aside here"
    )
    sub.add_argument("--check", action="store_true", help="then run the quality checks")
    sub.add_argument(
        "--report", action="store_true", help="then show both severity reports"
    )

    sub = command(load_years, "table")
    sub.add_argument("exports", nargs="+", type=_numbered_path, metavar="YEAR=PATH")
    sub = command(deliver, "table")
    sub.add_argument(
        "deliveries", nargs="+", type=_numbered_path, metavar="NUMBER=PATH"
    )
    command(screen, "source", "table")
    sub = with_results(command(revise, "source", "table"))
    sub.add_argument(
        "--by-month", action="store_true", help="first divide the table by month"
    )
    with_results(command(audit, "table"))
    with_results(command(check, "table"), findings=True)

    sub = with_results(command(report, "table"))
    sub.add_argument("files", nargs="*", metavar="FILE")
    sub.add_argument(
        "--view", default=runner.VIEW_NAME, help="the table's name in the SQL"
    )
    sub.add_argument(
        "--double-literals", action="store_true", help="read 1.0 as a double"
    )
    sub = command(release, "table", "output")
    sub.add_argument(
        "--limit", type=int, default=5, help="hide groups smaller than this"
    )
    sub.add_argument(
        "--records", action="store_true", help="release records instead of counts"
    )

    sub = command(stream, "source", "table")
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--schema-from",
        metavar="PATH",
        help="for load: a file with the export's schema",
    )
    sub.add_argument("--max-files", type=int, help="most files per batch")
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )

    sub = with_results(command(query, "data-dir"))
    sub.add_argument("name", choices=all_queries(), metavar="NAME")
    return parser


def _validate_output_paths(spark: SparkSession, args: Namespace) -> None:
    """A result replaces what is at its path, so that must be none that the job reads."""
    given = {name: path for name, path in vars(args).items() if path}
    inputs = [given[name] for name in ("source", "table") if name in given]
    if "data_dir" in given:
        inputs += [folder.path(args.data_dir, table) for table in folder.TABLES]
    for name in given.keys() & {"output", "failures"}:
        check_no_path_overlap(spark, given[name], *inputs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or in a new one, and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseload").setLevel(args.log_level)
    try:
        spark = spark or build_session(master=args.master)
        _validate_output_paths(spark, args)
        return args.run(spark, args)
    except CaseloadError as error:
        log.error("%s", error)
    except Exception:
        log.exception("The job failed")
    return FAILURE
