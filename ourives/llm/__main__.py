"""Run one corpus job on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ourives.llm import jobs
from ourives.session import build_session

JOBS = (
    jobs.secret_scan,
    jobs.license_scan,
    jobs.personal_data_scan,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.benchmark_leaks,
    jobs.nearest_neighbours,
    jobs.token_files,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ourives.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
