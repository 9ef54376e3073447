"""Command-line interface: `python -m ebbtide <command>`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ebbtide.periods import Months, to_utc
from ebbtide.plans.loading import extract_database
from ebbtide.plans.marts import build_and_test, run_sql
from ebbtide.queries.catalog import get_all_queries
from ebbtide.queries.inputs import SOURCE_KINDS, Source, open_billing, create_source
from ebbtide.session import build_session
from ebbtide.sources import formats
from ebbtide.sources.database import Database, DatabaseError
from ebbtide.sources.files import write_billing
from ebbtide.sources.schemas import SchemaError
from ebbtide.sources.synthetic import generate_billing
from ebbtide.sources.tables import Warehouse

SUCCESS, TESTS_FAILED, CANNOT_RUN = 0, 1, 2


class UsageError(ValueError):
    """Raised when the options or SQL statement are invalid for the command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is _list_queries:
        return _list_queries()
    try:
        return options.command(build_session(options.master), options)
    except (UsageError, FileNotFoundError, SchemaError, DatabaseError) as error:
        print(f"error: {error}", file=sys.stderr)
        return CANNOT_RUN


def _list_queries() -> int:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")
    return SUCCESS


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a built-in query."""
    query = get_all_queries()[options.query]
    query_params = inspect.signature(query).parameters
    cli_args = {"target": options.target, "months": options.months}
    query_kwargs = {
        name: value for name, value in cli_args.items() if value is not None
    }
    if unsupported_args := sorted(query_kwargs.keys() - query_params.keys()):
        raise UsageError(f"{options.query} takes no --{unsupported_args[0]}")
    if "as_of" in query_params:
        query_kwargs["as_of"] = options.as_of
    return _output_result(
        query(spark, _resolve_source(options), **query_kwargs), options
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run SQL over a source's tables and staging views, a target's published marts, and the last twelve `months`."""
    billing = (
        open_billing(spark, _resolve_source(options))
        if options.source or options.source_kind == "database"
        else None
    )
    Months.trailing(options.as_of).spine(spark).createOrReplaceTempView("months")
    try:
        result_df = run_sql(
            spark,
            options.statement,
            billing,
            options.target and Warehouse(spark, options.target),
        )
    except AnalysisException as error:
        raise UsageError(error.getMessage()) from None
    return _output_result(result_df, options)


def _run_tests(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the marts and run the data tests. Exits with 1 if any test fails."""
    test_run = build_and_test(
        open_billing(spark, _resolve_source(options)),
        Warehouse(spark, options.target),
        options.as_of,
    )
    _output_result(
        test_run.results.orderBy("passed", "relation", "column_name", "test"), options
    )
    return SUCCESS if test_run.passed else TESTS_FAILED


def _seed_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write synthetic billing tables for trying out the other commands."""
    billing = generate_billing(spark, options.customers, options.as_of, options.seed)
    write_billing(billing, Warehouse(spark, options.target))
    return SUCCESS


def _extract_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Extract the billing tables from the database configured by the DB_* environment variables."""
    extract_database(Database.from_environment(), Warehouse(spark, options.target))
    return SUCCESS


def _resolve_source(options: argparse.Namespace) -> Source:
    try:
        return create_source(options.source_kind, options.source)
    except ValueError:
        raise UsageError(f"a {options.source_kind} source needs --source") from None


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        formats.save(df, options.output, options.format)
    else:
        df.show(options.show, truncate=False)
    return SUCCESS


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        to_utc(timestamp)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser, io_parser, target_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    session_parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    session_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        help="report instant, in UTC unless it has a zone",
    )
    io_parser.add_argument(
        "--source", help="folder, catalog namespace or JDBC address of the input tables"
    )
    io_parser.add_argument(
        "--source-kind",
        choices=SOURCE_KINDS,
        default="parquet",
        help="what --source names",
    )
    io_parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    io_parser.add_argument(
        "--format",
        choices=formats.FORMATS,
        default="parquet",
        help="format of --output",
    )
    io_parser.add_argument("--show", type=int, default=60, help="how many rows to show")
    target_parser.add_argument(
        "--target", required=True, help="folder to store tables in"
    )

    parser = argparse.ArgumentParser(
        prog="ebbtide", description="Subscription churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[..., int], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_queries)
    run_parser = add_command("run", _run_query, session_parser, io_parser)
    run_parser.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="query",
        help="a name from `ebbtide list`",
    )
    run_parser.add_argument(
        "--target",
        help="folder to store tables in; by default a new one in the shared folder",
    )
    run_parser.add_argument(
        "--months",
        type=int,
        help="how many months to cover, where the query lets one choose",
    )
    sql_parser = add_command("sql", _sql, session_parser, io_parser)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--target", help="folder in which marts have been published"
    )
    add_command("test", _run_tests, session_parser, io_parser, target_parser)
    seed_parser = add_command("seed", _seed_tables, session_parser, target_parser)
    seed_parser.add_argument("--customers", type=int, default=500)
    seed_parser.add_argument("--seed", type=int, default=0)
    add_command("extract", _extract_tables, session_parser, target_parser)
    return parser
