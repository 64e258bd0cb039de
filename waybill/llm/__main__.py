"""Run one of the corpus jobs from a shell or ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waybill import build_session
from waybill.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the selected job and write its result as Parquet."""
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if "tables_dir" in inspect.get_annotations(job)
    }
    parser = argparse.ArgumentParser(prog="waybill.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name, metavar="job", help="%(choices)s")
    parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet files"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs_by_name[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
