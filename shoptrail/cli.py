"""Command-line interface: ``python -m shoptrail JOB INPUT [OUTPUT]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import (
    baskets,
    behavior,
    chats,
    deliveries,
    mining,
    orders,
    preparation,
    publishing,
    report,
    segmentation,
    segments,
    stages,
)
from shoptrail.session import session_builder
from shoptrail.sources.outputs import OutputFolder, Run, store_result
from shoptrail.streaming import baskets as live_baskets
from shoptrail.streaming import chats as live_chats
from shoptrail.streaming import events as live_events
from shoptrail.streaming.runner import TriggerConfig

MODULES = (
    stages,
    preparation,
    deliveries,
    behavior,
    orders,
    baskets,
    mining,
    segmentation,
    segments,
    report,
    publishing,
    chats,
    live_events,
    live_baskets,
    live_chats,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}

EXPORTS = {"csv": Run.export_csv, "json": Run.export_json}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the CLI arguments for a job parameter."""
    if parameter.name == "data_dir":
        subparser.add_argument(
            "data_dir", metavar="INPUT", help="folder of the input tables"
        )
    elif parameter.name == "pace":
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files in a micro-batch"
        )
        subparser.add_argument(
            "--interval", help="keep running and poll this often: '1 minute'"
        )
    elif parameter.name not in ("spark", "output_dir"):
        value_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        subparser.add_argument(
            flag, type=value_type, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Web shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        for parameter in parameters.values():
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "output_dir",
            metavar="OUTPUT",
            nargs="?" if "data_dir" in parameters else None,
            help="folder of the stored results",
        )
        subparser.add_argument(
            "--export", choices=EXPORTS, help="also write the result in this form"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. Query results are also saved if an output directory is given."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in parameters}
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(args.files_per_batch, args.interval)
    result = job(spark, **kwargs)
    if args.output_dir and "output_dir" not in parameters:
        result = store_result(args.job, args.job, result, args.output_dir)
    if args.export:
        with OutputFolder(spark, args.output_dir).run("export") as run:
            result = EXPORTS[args.export](run, f"{args.job}_{args.export}", result)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.export and not args.output_dir:
        parser.error("--export needs an OUTPUT folder")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    with session_builder(f"shoptrail {args.job}").getOrCreate() as spark:
        run_job(spark, args).show(args.show, truncate=60)
