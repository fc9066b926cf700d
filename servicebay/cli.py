"""Command-line interface: `python -m servicebay JOB SOURCE [options]`."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import date

from servicebay.jobs import Job, all_jobs
from servicebay.session import build_session
from servicebay.sources.database import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its result or write it to a new Parquet directory."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    n_rows = options.pop("show")
    if database_name := options.pop("as_database", None):
        if not options["store"]:
            parser.error("--as-database needs a --store")
        options["store"] = Database(build_session(), options["store"], database_name)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(n_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="servicebay",
        description="Spark jobs for a chain of vehicle service centers.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "source", help="a folder of Parquet tables, a store, or catalog:NAME"
        )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="otherwise, the rows to print"
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after `spark` and `source`."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if parameter.name == "store":
            command.add_argument(
                flag, help="the store to change; without it, a dry run"
            )
            help_text = "open the store as this named database, so that its tables stay in buckets"
            command.add_argument("--as-database", metavar="NAME", help=help_text)
        elif default is parameter.empty:
            command.add_argument(flag, type=param_type, required=True)
        elif param_type is bool:
            command.add_argument(flag, action="store_true")
        else:
            converter = date.fromisoformat if param_type is date else param_type
            help_text = None if default is None else f"default: {default}"
            command.add_argument(flag, type=converter, default=default, help=help_text)
