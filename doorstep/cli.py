"""CLI that exposes each entry point as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from enum import EnumType
from types import UnionType
from typing import Any, get_args, get_origin

from doorstep.catalog import PACKAGES, get_entry_points
from doorstep.errors import DoorstepError
from doorstep.session import build_session
from doorstep.settings import DateRange

log = logging.getLogger(__name__)

_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    DateRange: DateRange.parse,
}
_DEFAULT_HELP = "default: %(default)s"


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> int:
    """Run the selected job, show or write its result, and return the exit code."""
    options = vars(_build_parser(packages).parse_args(argv))
    job, data_dir, output_path, num_rows, local_cores = (
        options.pop(name) for name in ("job", "folder", "output", "show", "local_cores")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    try:
        result = job(build_session(local_cores), data_dir, **options)
    except DoorstepError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    return 0


def _build_parser(packages: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_entry_points(packages).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=dir_param.name.upper())
        for param in option_params:
            flag = "--" + param.name.replace("_", "-")
            arg_options = _get_argument_options(param.annotation)
            subparser.add_argument(
                flag, default=param.default, help=_DEFAULT_HELP, **arg_options
            )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print otherwise"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine, sized for it"
        )
    return parser


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if isinstance(annotation, EnumType):
        return {"type": annotation, "choices": list(annotation)}
    if origin is None:
        return {"type": _ARG_PARSERS.get(annotation, annotation)}
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    return {"type": _make_key_value_parser(type_args[1]), "metavar": "NAME=VALUE,..."}


def _make_key_value_parser(value_type: type) -> Callable[[str], dict[str, Any]]:
    def parse_pairs(text: str) -> dict[str, Any]:
        items = (pair.split("=") for pair in text.split(","))
        return {name: value_type(value) for name, value in items}

    return parse_pairs
