"""Command-line interface for the corpus jobs: ``python -m panelcast.llm JOB DATA_DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from panelcast.llm import queries
from panelcast.session import build_session
from panelcast.sources.store import VersionedTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and commit its result as a new version of the table named after the job."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    table = VersionedTable(spark, f"{args.output}/{args.job.__name__}")
    print(table.commit(args.job(spark, args.data_dir).write.parquet))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m panelcast.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the input tables"
            )
            subparser.add_argument(
                "--output",
                required=True,
                metavar="DIR",
                help="where the result is stored",
            )
            subparser.add_argument(
                "--master", help="the Spark master, if spark-submit does not set it"
            )
            subparser.set_defaults(job=job)
    return parser
