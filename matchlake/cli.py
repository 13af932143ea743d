"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from matchlake.plans import (
    extraction,
    loads,
    models,
    quality,
    questions,
    reports,
    staging,
    streams,
    tables,
    upkeep,
)
from matchlake.session import build_session

_JOB_MODULES = (
    loads,
    extraction,
    staging,
    tables,
    upkeep,
    quality,
    questions,
    reports,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``matchlake.plans`` job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _integer_or_none(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_types = typing.get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if bool in param_types:
        kwargs["action"] = "store_true"
    elif int in param_types:
        kwargs["type"] = _integer_or_none if type(None) in param_types else int
    elif Sequence[str] in param_types:
        kwargs["nargs"] = "+"
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchlake", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of landed and stored tables")
        subparser.add_argument(
            "--save", metavar="DIR", help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the selected job, then print its first rows or write the full result to Parquet."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows)
