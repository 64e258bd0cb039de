"""Run the enrichment job, or one of the ready-made jobs, from a shell or ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from waybill import build_session, jobs, launch


def discover_jobs() -> dict[str, Callable]:
    """Return the public job functions in ``waybill.jobs``, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(jobs.__path__)
        if info.name != "common"
    )
    modules = [
        importlib.import_module(f"{jobs.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    enrich_parser = subparsers.add_parser(
        "enrich", help="stream one topic into another, enriched"
    )
    enrich_parser.set_defaults(action=launch.run)
    launch.add_options(enrich_parser)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="%(choices)s"
    )
    run_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet files"
    )
    run_parser.add_argument(
        "--output", help="new Parquet folder for the result; else its start is shown"
    )
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_jobs()[args.job](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("waybill").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    main()
