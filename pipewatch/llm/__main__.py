"""Command-line interface for corpus reports: ``python -m pipewatch.llm REPORT FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pipewatch.cli import setting
from pipewatch.folders import clear_scratch
from pipewatch.llm import queries
from pipewatch.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per report in ``REPORTS``."""
    parser = argparse.ArgumentParser(
        "pipewatch.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in queries.REPORTS:
        description = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "folder", help="holds documents.parquet, or pages and labels"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else some rows are shown"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and clean up its intermediate results."""
    arguments = build_parser().parse_args(argv)
    spark = build_session(
        f"pipewatch {arguments.report.__name__}", dict(arguments.conf)
    )
    try:
        result_df = arguments.report(spark, arguments.folder)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=60)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
