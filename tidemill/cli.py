"""Score benefits, run a quarterly media refresh, read uploaded files, or run any query on a data directory."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.filters import filter_equals
from tidemill.plans.benefits import queries as benefit_queries
from tidemill.plans.benefits.inputs import ScoringInputs
from tidemill.plans.benefits.landscape import CURRENT_YEAR
from tidemill.plans.benefits.programmes import PROGRAMMES
from tidemill.plans.benefits.scoring import run_scoring
from tidemill.plans.corpus import queries as corpus_queries
from tidemill.plans.enrollment import queries as enrollment_queries
from tidemill.plans.media import queries as media_queries
from tidemill.plans.media.quarters import fiscal_quarter
from tidemill.plans.media.refresh import (
    REQUIRED_ARGUMENTS,
    MediaRefresh,
    MediaSources,
    Status,
)
from tidemill.plans.profiling import queries as profiling_queries
from tidemill.plans.uploads import queries as upload_queries
from tidemill.plans.uploads.feeds import READERS
from tidemill.plans.uploads.inbox import Inbox
from tidemill.plans.uploads.schemas import infer_csv_schemas
from tidemill.runtime import build_session
from tidemill.sources.grids import read_binary_files
from tidemill.sources.parquet_files import write_table
from tidemill.streaming import queries as streaming_queries

_QUERY_MODULES = (
    benefit_queries,
    media_queries,
    enrollment_queries,
    upload_queries,
    corpus_queries,
    profiling_queries,
    streaming_queries,
)

# argparse settings for optional query parameters, keyed by type annotation. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "int | None": {"type": int},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Quarter": {"type": fiscal_quarter, "metavar": "FY22Q1"},
    "Quarters": {"type": fiscal_quarter, "metavar": "FY22Q1", "nargs": "+"},
}
_PROGRAMMES = {programme.name: programme for programme in PROGRAMMES}
_TABLE_HELP = "a catalog table or a Parquet path"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 for an unsuccessful refresh."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    return arguments.command(build_session(), arguments) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidemill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], int | None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("--output", required=True, help="the folder to write to")
        return subparser

    score = add_command("score", _score)
    score.add_argument("programme", choices=_PROGRAMMES)
    for name in ("benefits", "landscape", "prevalence"):
        score.add_argument(
            f"--{name}", required=True, help=f"a .csv file, {_TABLE_HELP}"
        )
    score.add_argument(
        "--sheets", required=True, help=f"an .xlsx workbook, {_TABLE_HELP}"
    )
    score.add_argument(
        "--current-year",
        type=int,
        default=CURRENT_YEAR,
        help="the year of landscape rows without one",
    )
    score.add_argument(
        "--year", type=int, help="the year to score; by default the current one"
    )
    score.add_argument(
        "--trust-width",
        action="store_true",
        help="take a mask of full length as it is written",
    )
    score.add_argument(
        "--list-once", action="store_true", help="count a repeated landscape row once"
    )

    refresh = add_command("refresh", _refresh)
    for name, example in (
        ("start-date", "2021-06-14"),
        ("end-date", "2021-09-12"),
        ("refresh-qtr", "FY22Q1"),
    ):
        refresh.add_argument(f"--{name}", required=True, metavar=example)
    refresh.add_argument(
        "--delivery",
        required=True,
        help=f"SQL with :start_date and :end_date, {_TABLE_HELP}",
    )
    refresh.add_argument(
        "--products", required=True, help=f"a Latin-1 .csv file, {_TABLE_HELP}"
    )
    refresh.add_argument(
        "--hierarchy", required=True, help=f"a .csv file, {_TABLE_HELP}"
    )
    refresh.add_argument(
        "--dry-run", action="store_true", help="check and report, but publish nothing"
    )
    refresh.add_argument(
        "--keep-null-keys",
        action="store_true",
        help="also publish rows with a null in a key",
    )
    refresh.add_argument(
        "--further-columns",
        action="store_true",
        help="also publish the hierarchy's other columns",
    )

    read = add_command("read", _read)
    read.add_argument("feed", choices=READERS)
    read.add_argument("folder")
    add_command("infer", _infer).add_argument(
        "folder", help="holds a folder of files per feed"
    )
    add_command("ingest", _ingest).add_argument(
        "folder", help="holds a folder of files per feed"
    )

    run = commands.add_parser(
        "run",
        help="Run a query on a folder of Parquet tables; 'run --help' lists them.",
    )
    query_commands = run.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries().items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = query_commands.add_parser(
            name, help=summary, description=query.__doc__
        )
        subparser.set_defaults(command=partial(_run, query))
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its start",
        )
        for param in _optional_parameters(query):
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=param.default,
                **_ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {}),
            )
    return parser


def _optional_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(query).parameters.values()
        if param.default is not param.empty
    ]


def _run(
    query: Callable[..., DataFrame], spark: SparkSession, arguments: Namespace
) -> None:
    query_kwargs = {
        param.name: getattr(arguments, param.name)
        for param in _optional_parameters(query)
    }
    result_df = query(spark, arguments.data_dir, **query_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(50)


def _score(spark: SparkSession, arguments: Namespace) -> None:
    """Score one programme's plans in every county, and write the scores as CSV."""
    sources = (
        arguments.benefits,
        arguments.landscape,
        arguments.sheets,
        arguments.prevalence,
    )
    inputs = ScoringInputs.open(
        spark, *sources, arguments.current_year, arguments.trust_width
    )
    year = arguments.year or arguments.current_year
    if filter_equals(
        inputs.of_year(year).benefits, "programme", arguments.programme
    ).isEmpty():
        raise SystemExit(
            f"{arguments.benefits} has no {arguments.programme} rows for {year}; all scores would be 0"
        )
    if arguments.list_once:
        inputs = inputs.listed_once()
    run_scoring(inputs, _PROGRAMMES[arguments.programme], year, arguments.output)


def _refresh(spark: SparkSession, arguments: Namespace) -> int:
    """Validate and publish one quarter of impressions, and print the outcome as JSON."""
    sources = MediaSources(arguments.delivery, arguments.products, arguments.hierarchy)
    options = (arguments.dry_run, arguments.keep_null_keys, arguments.further_columns)
    refresh = MediaRefresh(spark, sources, arguments.output, *options)
    outcome = refresh.run(
        **{name: getattr(arguments, name) for name in REQUIRED_ARGUMENTS}
    )
    print(
        json.dumps(
            {
                field.name: getattr(outcome, field.name)
                for field in fields(outcome)
                if field.repr
            }
        )
    )
    return int(outcome.status != Status.SUCCESS)


def _read(spark: SparkSession, arguments: Namespace) -> None:
    """Load a directory of one feed's uploaded files into a Parquet table, and write error reports."""
    df = READERS[arguments.feed](
        read_binary_files(spark, arguments.folder)
    ).write_reports(arguments.output)
    write_table(df, f"{arguments.output}/{arguments.feed}_rows")


def _infer(spark: SparkSession, arguments: Namespace) -> None:
    """Infer the schema of every uploaded CSV file, and write the results to a Parquet table."""
    write_table(
        infer_csv_schemas(read_binary_files(spark, arguments.folder)),
        f"{arguments.output}/file_schemas",
    )


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest newly uploaded files, and record each file in the manifest."""
    manifest_df = Inbox(spark, arguments.output).ingest(
        read_binary_files(spark, arguments.folder)
    )
    manifest_df.groupBy("feed", "outcome").count().show()
