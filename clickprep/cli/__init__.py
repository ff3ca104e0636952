"""Run a job from the command line: ``python -m clickprep <command> --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickprep.cli.commands import COMMANDS, query
from clickprep.cli.options import Run
from clickprep.session import job_settings, session_builder


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="clickprep")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command.

    Job tables are registered in the Hive metastore so they persist after the process exits.
    Temporary tables created by ``query`` are not.
    """
    args = parse_args(argv)
    job, _ = COMMANDS[args.command]
    use_metastore = job is not query
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("clickprep").setLevel(logging.INFO)
        spark = session_builder(
            f"clickprep {args.command}", lasting=use_metastore
        ).getOrCreate()
    if use_metastore:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": args.database}
        )
    with job_settings(spark):
        job(Run(spark, args))
