"""Command-line interface: ``python -m leadflow JOB DATA_DIR [options]``. Options map to the job's keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadflow.plans import (
    campaigns,
    crm,
    duplicates,
    flows,
    intake,
    live,
    maintenance,
    models,
    providers,
    qualification,
    reports,
    stages,
)
from leadflow.session import get_session
from leadflow.sources.providers import Provider
from leadflow.streaming import leads, monitors
from leadflow.streaming.runner import StreamSettings

_DESCRIPTION = "Qualify, export and report on sales leads."
_MODULES = (
    flows,
    intake,
    qualification,
    live,
    providers,
    crm,
    maintenance,
    campaigns,
    reports,
    duplicates,
    models,
    leads,
    monitors,
    stages,
)

_ARG_PARSERS = {datetime: datetime.fromisoformat, Provider: pkgutil.resolve_name}
_METAVARS = {datetime: "ISO_TIME", Provider: "MODULE:NAME"}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _MODULES, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadflow", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        job_doc = _get_description(job)
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name,
            help=job_doc.splitlines()[0],
            description=job_doc,
            formatter_class=formatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        _add_options(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments and show or save the result."""
    options = dict(vars(args))
    job = options.pop("job")
    output_path = options.pop("save")
    if "settings" in inspect.signature(job).parameters:
        setting_names = inspect.signature(StreamSettings).parameters
        options["settings"] = StreamSettings(
            **{name: options.pop(name) for name in setting_names}
        )
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def main(
    modules: Sequence[ModuleType] = _MODULES, description: str = _DESCRIPTION
) -> None:
    args = build_parser(modules, description).parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leadflow").setLevel(logging.INFO)
    run(get_session(f"leadflow {args.job.__name__}"), args)


def _get_description(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).replace("``", "")


def _add_options(parser: argparse.ArgumentParser, func: Callable[..., Any]) -> None:
    for name, parameter in inspect.signature(func, eval_str=True).parameters.items():
        if parameter.annotation is StreamSettings:
            parser.epilog = _get_description(StreamSettings)
            _add_options(parser, StreamSettings)
        elif name not in ("spark", "data_dir"):
            parser.add_argument(
                "--" + name.replace("_", "-"), **_build_option_kwargs(parameter)
            )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": parameter.default,
            "help": None if parameter.default is None else "default: %(default)s",
        }
    if arg_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    is_sequence = typing.get_origin(parameter.annotation) is Sequence
    kwargs["nargs"] = "+" if is_sequence else None
    return {
        **kwargs,
        "type": _ARG_PARSERS.get(arg_type, arg_type),
        "metavar": _METAVARS.get(arg_type),
    }
