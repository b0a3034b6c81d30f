"""Command-line interface: ``python -m shoptrail.llm JOB CORPUS OUTPUT``."""

import argparse

from shoptrail.llm import jobs
from shoptrail.session import session_builder


def main() -> None:
    """Run one corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m shoptrail.llm", description=jobs.__doc__
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument("corpus", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    with session_builder(f"shoptrail {args.job}").getOrCreate() as spark:
        getattr(jobs, args.job)(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
