"""Read-only execution of analysts' SQL against named views."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from caseload.sources import scratch
from caseload.sources.files import Location

log = logging.getLogger(__name__)

SqlArgs = Sequence[object] | Mapping[str, object] | None

# Matches a string literal, quoted identifier or comment (all left unchanged), or a decimal literal.
_SKIPPED_OR_DECIMAL = re.compile(
    r"""'(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | --[^\n]* | /\*.*?\*/
    | (?P<decimal> (?<![\w.]) (?:\d+\.\d* | \.\d+) (?![\w.] | \s+(?:second|percent)) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)


def with_double_literals(sql: str) -> str:
    """Rewrite decimal literals such as `1.0` as DOUBLE literals.

    Spark parses them as DECIMAL, and averaging adds only four digits of scale. Reports written
    for other engines often compute a rate as the average of `1.0` and `0.0`.
    """
    return _SKIPPED_OR_DECIMAL.sub(
        lambda match: match[0] + ("D" if match["decimal"] else ""), sql
    )


def run_sql(
    spark: SparkSession, sql: str, views: Mapping[str, DataFrame], args: SqlArgs = None
) -> DataFrame:
    """Run a query against the named views, binding `args` to its `?` or `:name` parameters.

    Bound values are never interpolated into the SQL. DDL and DML statements are rejected: Spark
    would execute them eagerly, so the text is first validated with `DESCRIBE QUERY`.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if args is not None:
        args = dict(args) if isinstance(args, Mapping) else list(args)
    spark.sql(f"DESCRIBE QUERY\n{sql}", args)
    return spark.sql(sql, args)


@dataclass(frozen=True)
class SqlFileResult:
    """The result of running one SQL file. `status` is `ok`, `missing` or `failed`."""

    position: int
    path: str
    status: str
    rows: DataFrame | None = None
    error: str | None = None


def run_sql_files(
    spark: SparkSession,
    paths: Sequence[str],
    views: Mapping[str, DataFrame],
    double_literals: bool = False,
) -> list[SqlFileResult]:
    """Run the query in each file in list order, continuing past missing files and failed queries.

    Each result is evaluated eagerly before the next file starts, so data-dependent runtime errors
    are also reported here rather than when the result is used.
    """
    results = []
    for position, path in enumerate(map(str, paths), start=1):
        file = Location(spark, path)
        if not file.is_file():
            log.error("Report %d is missing: %s", position, path)
            results.append(SqlFileResult(position, path, "missing"))
            continue
        try:
            sql = (
                with_double_literals(file.read_text())
                if double_literals
                else file.read_text()
            )
            result_df = scratch.checkpoint(run_sql(spark, sql, views))
        except (PySparkException, Py4JJavaError, UnicodeDecodeError) as error:
            reason = str(error).strip().partition("\n")[0]
            log.error("Report %d (%s) failed: %s", position, path, reason)
            results.append(SqlFileResult(position, path, "failed", error=reason))
        else:
            log.info("Report %d is ready: %s", position, path)
            results.append(SqlFileResult(position, path, "ok", result_df))
    return results
