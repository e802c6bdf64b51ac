"""Command-line interface: ``capshare JOB --input DIR [--output DIR] [settings]``.

A job's settings are its keyword-only arguments, plus the fields of ``Rules`` and ``Pace`` if it accepts them.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from capshare.jobs import JOBS
from capshare.session import build_session
from capshare.sources.schemas import TABLE_SCHEMAS
from capshare.sources.sinks import export_table
from capshare.sources.tables import InputError, check_tables, has_table


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "capshare",
) -> int:
    args = _build_parser(jobs, program).parse_args(argv)
    try:
        result = _run_job(build_session(args.master), jobs[args.job], args)
    except InputError as error:
        print(f"capshare: {error}", file=sys.stderr)
        return 2
    if args.show:
        result.show(args.show, truncate=40)
    return 0


def _run_job(spark: SparkSession, job: Callable, args: argparse.Namespace) -> DataFrame:
    if existing_tables := [
        name for name in TABLE_SCHEMAS if has_table(spark, args.input, name)
    ]:
        check_tables(spark, args.input, existing_tables)
    settings = _resolve_settings(job, vars(args))
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.input, args.output, **settings)
    result = job(spark, args.input, **settings)
    return export_table(result, args.output, args.job) if args.output else result


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring.partition("Args:")[0],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="the folder to read"
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="the folder to write into; without it nothing is kept",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        _add_setting_arguments(subparser, job)
    return parser


def _get_settings(target: Callable) -> dict[str, tuple[Any, Any]]:
    """Return the type and default of each keyword-only argument of a job, or each field of a dataclass."""
    hints = get_type_hints(target)
    return {
        name: (hints[name], parameter.default)
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY or dataclasses.is_dataclass(target)
    }


def _add_setting_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, (type_hint, default) in _get_settings(target).items():
        if dataclasses.is_dataclass(type_hint):
            _add_setting_arguments(parser, type_hint)
            continue
        help_match = re.search(
            rf"^ +{name}: (.*)$", inspect.getdoc(target), re.MULTILINE
        )
        optional_kwargs = {
            "default": default,
            "help": f"{help_match[1] if help_match else ''} (default: %(default)s)",
        }
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else optional_kwargs
        )
        parser.add_argument(
            "--" + name.replace("_", "-"), **_get_argparse_options(type_hint), **kwargs
        )


def _get_argparse_options(type_hint: Any) -> dict[str, Any]:
    if type_hint is bool:
        return {"action": "store_true"}
    if get_origin(type_hint) is UnionType:
        return _get_argparse_options(get_args(type_hint)[0])
    if type_hint == tuple[tuple[str, str], ...]:
        return {"type": _parse_pair, "nargs": "*", "metavar": "OLD=NEW"}
    return (
        {"type": get_args(type_hint)[0], "nargs": "+"}
        if get_origin(type_hint) is tuple
        else {"type": type_hint}
    )


def _parse_pair(text: str) -> tuple[str, str]:
    old, new = text.split("=", 1)
    return old, new


def _resolve_settings(target: Callable, values: dict[str, Any]) -> dict[str, Any]:
    settings = {}
    for name, (type_hint, _) in _get_settings(target).items():
        value = (
            type_hint(**_resolve_settings(type_hint, values))
            if dataclasses.is_dataclass(type_hint)
            else values[name]
        )
        settings[name] = tuple(value) if isinstance(value, list) else value
    return settings
