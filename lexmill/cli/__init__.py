"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lexmill.cli import preparation, streams, topics, vectors


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 0 on success, 1 if the job fails and 2 for usage errors."""
    parser = argparse.ArgumentParser(
        "lexmill", description="Text mining for job adverts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (preparation, vectors, topics, streams):
        module.register(subparsers)
    return run_command(parser, argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run the selected subcommand in a Spark session and return the exit status."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lexmill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"{parser.prog} {args.command}")
    # Long-running jobs rely on Spark cleaning up checkpoints that are no longer referenced.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    try:
        args.run(builder.getOrCreate(), args)
    except (OSError, ValueError, AnalysisException) as error:
        print(f"{parser.prog} {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
