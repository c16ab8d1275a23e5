"""Command-line entry point. Each job's parameters are exposed as CLI options."""

import inspect
import json
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, timedelta
from decimal import Decimal
from types import UnionType
from typing import Any, get_args, get_origin

from tallyhouse.jobs import get_all_jobs
from tallyhouse.metrics.filters import Filter, between, equal_to
from tallyhouse.metrics.formats import format_measures
from tallyhouse.session import create_session
from tallyhouse.sources.files import write_csv

_INJECTED_PARAMS = ("spark", "clock")
_PARSERS: dict[Any, Callable[[Any], Any]] = {
    date: date.fromisoformat,
    timedelta: lambda hours: timedelta(hours=float(hours)),
    Decimal: lambda value: Decimal(str(value)),
    bool: lambda value: json.loads(str(value).lower()),
    Filter: lambda values: (
        between(**values) if isinstance(values, Mapping) else equal_to(*values)
    ),
}
_FORMAT_HELP = """Dates are YYYY-MM-DD and durations are hours. Lists, rates, rules, filters and pivots are JSON.
A filter is a list of values, or a range with "first", "last" or both."""


def build_parser(jobs: Mapping[str, Callable] | None = None) -> ArgumentParser:
    """Build an argument parser with one subcommand per job. Defaults to the reporting jobs."""
    common_parser = ArgumentParser(add_help=False)
    run_options = common_parser.add_argument_group("running")
    run_options.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    run_options.add_argument(
        "--save-csv", metavar="FOLDER", help="write the result as CSV to a new folder"
    )
    run_options.add_argument(
        "--save-parquet",
        metavar="FOLDER",
        help="write the result as Parquet to a new folder",
    )
    run_options.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if nothing is saved",
    )

    parser = ArgumentParser(prog="tallyhouse", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            epilog=_FORMAT_HELP,
            parents=[common_parser],
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_options(job):
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_make_option_parser(parameter.annotation),
                required=parameter.default is parameter.empty,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job selected on the command line and save or print its result."""
    jobs = jobs or get_all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    job = jobs[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_options(job)
    }
    result = job(
        create_session(args.local),
        **{name: value for name, value in job_kwargs.items() if value is not None}
    )
    if args.save_csv:
        write_csv(result, args.save_csv)
    if args.save_parquet:
        result.write.parquet(args.save_parquet)
    if not (args.save_csv or args.save_parquet):
        format_measures(result).show(args.show, truncate=False)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in _INJECTED_PARAMS
    ]


def _make_option_parser(annotation: Any) -> Callable[[str], Any]:
    def option(text: str) -> Any:
        target_type = _unwrap_union(annotation)
        is_container = get_origin(target_type) is not None or is_dataclass(target_type)
        return _convert(json.loads(text) if is_container else text, annotation)

    return option


def _unwrap_union(annotation: Any) -> Any:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _convert(value: Any, annotation: Any) -> Any:
    """Convert a string or parsed JSON value to the annotated type."""
    target_type = _unwrap_union(annotation)
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if value is None:
        return None
    if target_type in _PARSERS:
        return _PARSERS[target_type](value)
    if origin is tuple:
        return tuple(
            _convert(item, item_type)
            for item, item_type in zip(value, type_args, strict=True)
        )
    if origin is Sequence:
        return [_convert(item, type_args[0]) for item in value]
    if origin is Mapping:
        return {
            _convert(key, type_args[0]): _convert(item, type_args[1])
            for key, item in value.items()
        }
    return target_type(**value) if is_dataclass(target_type) else target_type(value)
