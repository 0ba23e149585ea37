"""Run a corpus job on stored tables."""

import argparse
from collections.abc import Sequence

from tallyhouse.cli import write_or_show, collect_jobs, build_output_parser
from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = collect_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description=__doc__, parents=[build_output_parser()]
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    write_or_show(
        JOBS[args.job](build_session(args.master), args.data_dir, **dict(args.param)),
        args,
    )


if __name__ == "__main__":
    main()
