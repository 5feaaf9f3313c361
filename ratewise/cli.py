"""Command-line interface: ``python -m ratewise JOB INPUT_DIR... [--output DIR]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from ratewise.plans import (
    analysis,
    effects,
    history,
    ingest,
    joint,
    learning,
    maintenance,
    preparation,
    profile,
    recommendations,
    scoring,
    tuning,
)
from ratewise.session import get_session
from ratewise.sources.output import Output
from ratewise.streaming import landing, models, monitoring

JOB_MODULES = (
    analysis,
    ingest,
    preparation,
    history,
    profile,
    effects,
    tuning,
    scoring,
    joint,
    recommendations,
    learning,
    maintenance,
    landing,
    monitoring,
    models,
)


def _get_parameter_names(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the functions in ``modules`` that take only ``spark`` and ``*_dir`` parameters and return a DataFrame."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and inspect.signature(func).return_annotation is DataFrame
        and _get_parameter_names(func)[:1] == ["spark"]
        and all(param.endswith("_dir") for param in _get_parameter_names(func)[1:])
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratewise", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for dir_param in _get_parameter_names(job)[1:]:
            if dir_param != "output_dir":
                subparser.add_argument(dir_param)
        subparser.add_argument(
            "--output",
            dest="output_dir",
            help=f"folder for the job's tables and results/{name}",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print (default: 20)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = _build_parser(modules).parse_args(argv)
    job = discover_jobs(modules)[args.job]
    spark = get_session(f"ratewise {args.job}")
    result_df = job(
        spark,
        *(getattr(args, dir_param) for dir_param in _get_parameter_names(job)[1:]),
    )
    if args.output_dir:
        result_df = Output(spark, args.output_dir).publish(
            f"results/{args.job}", result_df
        )
    result_df.show(args.rows, truncate=60)
