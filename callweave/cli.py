"""Command-line interface. Every public job function taking ``spark`` and ``source_dir`` is a subcommand."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from callweave.session import build_session

_JOB_PACKAGES = ("jobs", "audits", "analytics", "network", "streaming", "learning")


def find_jobs(
    packages: Sequence[str] = _JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover the job functions in the given subpackages and return them keyed by name."""
    jobs = {}
    for package in map(import_module, (f"callweave.{name}" for name in packages)):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == module_info.name and leading_params == [
                    "spark",
                    "source_dir",
                ]:
                    jobs[name] = function
    return {name: job for name, job in jobs.items() if not name.startswith("_")}


def build_parser(packages: Sequence[str] = _JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="callweave", description=import_module("callweave").__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source_dir", help="folder of source tables, or a JDBC address"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        subparser.add_argument(
            "--save-to",
            help="new folder for the result as Parquet; else a sample is shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _JOB_PACKAGES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("callweave").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=60)


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    value_type = next(iter(get_args(annotation)), annotation)
    if get_origin(annotation) is Mapping:
        return {
            "type": json.loads,
            "metavar": "JSON",
            "help": 'an object such as {"name": "other"}',
        }
    required = parameter.default is parameter.empty
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            value_type, value_type
        ),
        "nargs": "+" if get_origin(annotation) is Sequence else None,
        "required": required,
        "default": None if required else parameter.default,
        "help": None if required else "default: %(default)s",
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
