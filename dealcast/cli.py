"""CLI for listing and running jobs, importing CSV files as input tables, and scoring ads with a saved model."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from dealcast.catalog import discover_jobs
from dealcast.plans.csv_import import import_csv_table
from dealcast.plans.scoring import score_ads
from dealcast.session import create_session
from dealcast.sources import schemas
from dealcast.sources.workspace import Workspace

MAX_HORIZONTAL_COLUMNS = 12


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dealcast", description="Demand analytics for classified ads on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", required=True, help="folder for tables, exports, models and reports"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )

    import_parser = subparsers.add_parser(
        "import-csv", help="create an input table from CSV files"
    )
    import_parser.add_argument("table", choices=schemas.TABLES, metavar="TABLE")
    import_parser.add_argument("csv_path")
    import_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    import_parser.add_argument("--sep", default=",")

    score_parser = subparsers.add_parser(
        "score", help="score a Parquet table of ads with a saved model"
    )
    score_parser.add_argument(
        "model", help="a folder under the models/ of a job's output"
    )
    score_parser.add_argument("ads_path")
    score_parser.add_argument(
        "--output", required=True, help="folder for the table and the export 'scores'"
    )
    return parser


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = dict(args.set)
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    if job_writes_output:
        options["output_dir"] = args.output
    try:
        inspect.signature(job).bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    spark = create_session()
    result = job(spark, args.data, **options)
    if not job_writes_output:
        result = Workspace(spark, args.output).table(args.job).replace(result)
    is_wide = len(result.columns) > MAX_HORIZONTAL_COLUMNS
    result.show(3 if is_wide else 20, vertical=is_wide)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("dealcast").setLevel(logging.INFO)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(discover_jobs().items())
            )
        )
    elif args.command == "run":
        _run(parser, args)
    elif args.command == "score":
        score_ads(
            args.model, create_session().read.parquet(args.ads_path), args.output
        ).show()
    else:
        rejected_count = import_csv_table(
            create_session(), args.table, args.csv_path, args.data, args.sep
        )
        print(f"{rejected_count} records went to {args.table}_rejected")
