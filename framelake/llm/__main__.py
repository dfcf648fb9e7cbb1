"""Command-line entry point: ``python -m framelake.llm JOB CORPUS --out FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from framelake.llm import jobs
from framelake.session import build_session
from framelake.storage.runs import get_latest_run, new_run


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a corpus and publish its result."""
    corpus_jobs = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if "corpus" in inspect.signature(job).parameters and job is not jobs.table
    }
    parser = argparse.ArgumentParser(
        "framelake.llm", description="Run a job over a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in corpus_jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("corpus", help="a folder of Parquet tables")
        subparser.add_argument(
            "--out", required=True, help="the folder in which to publish"
        )
    args = parser.parse_args(argv)

    spark, job = build_session(for_pixels=False), corpus_jobs[args.job]
    if "out" in inspect.signature(job).parameters:
        job(spark, args.corpus, args.out)
    else:
        with new_run(spark, args.out) as run:
            run.write("result", job(spark, args.corpus))
    print("Published in", get_latest_run(spark, args.out).folder)


if __name__ == "__main__":
    main()
