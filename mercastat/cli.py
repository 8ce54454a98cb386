"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Sequence

from mercastat.jobs import RESULT, all_jobs, run_job
from mercastat.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="mercastat", description="Run one analysis and publish its tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job_fn in all_jobs().items():
        docstring = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help=f"folder in which {name}/ is published"
        )
        subparser.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or all local cores",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="Spark setting as KEY=VALUE",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.set_defaults(job=job_fn)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    args = build_parser().parse_args(argv)
    spark = build_session(
        f"mercastat {args.job.__name__}", args.master, dict(args.conf)
    )
    output = run_job(args.job, spark, args.data, args.output)
    if args.show > 0:
        output.read(RESULT).show(args.show)
    print(f"Published in {output.folder}")
