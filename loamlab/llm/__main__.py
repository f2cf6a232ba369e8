"""Command-line entry point: `python -m loamlab.llm JOB --input DIR --output DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loamlab.llm import queries
from loamlab.session import build_session
from loamlab.sources.tables import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and save its result as a table named after the job."""
    parser = argparse.ArgumentParser(
        prog="loamlab.llm", description="Spark jobs that prepare text for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job in queries.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--input", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument("--output", required=True, help="folder of saved tables")
    args = parser.parse_args(argv)
    spark = build_session()
    job = getattr(queries, args.job)
    output = OutputFolder(spark, args.output)
    job_kwargs = (
        {"store_dir": f"{output.path}/token_store"}
        if job is queries.stored_token_ids
        else {}
    )
    result = output.save(args.job, job(spark, args.input, **job_kwargs))
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
