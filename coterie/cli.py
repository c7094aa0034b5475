"""Command-line interface: ``python -m coterie <command> <path> <path>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import Row, SparkSession

from coterie.plans import jobs
from coterie.session import build_session
from coterie.sources.text import HiddenFileError

COMMANDS = {
    "cluster": jobs.cluster_file,
    "cluster-hub": jobs.cluster_file_hub,
    "cluster-multi-round": jobs.cluster_file_multi_round,
    "cluster-auto": jobs.cluster_file_auto,
    "cluster-folder": jobs.cluster_folder,
    "match": jobs.match_file,
    "quarantine": jobs.quarantine_file,
    "verify-clustering": jobs.verify_clustering_file,
    "verify-matching": jobs.verify_matching_file,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coterie", description="Cluster, match and verify large graphs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for param_name in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(param_name)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 for an invalid solution, hidden input file or existing output."""
    args = vars(_build_parser().parse_args(argv))
    job = COMMANDS[args.pop("command")]
    logging.basicConfig(stream=sys.stdout, format="%(asctime)s %(message)s")
    logging.getLogger("coterie").setLevel(logging.INFO)
    try:
        result = job(spark or build_session(), **args)
    except (FileExistsError, HiddenFileError) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, Row):
        print(
            ", ".join(
                f"{name}: {value}"
                for name, value in result.asDict().items()
                if value is not None
            )
        )
        return 0 if result.valid else 1
    return 0
