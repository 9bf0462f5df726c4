"""Command-line interface: ``python -m perfdelta JOB --source FOLDER``, with one option per job parameter."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from perfdelta import plans, streaming
from perfdelta.plans.reports.regressions import register_views
from perfdelta.session import build_session

Job = Callable[..., DataFrame]


def sql(spark: SparkSession, source: str, query: str) -> DataFrame:
    """Run a SQL query against the catalog tables and report views."""
    register_views(spark, source)
    return spark.sql(query)


def available_jobs() -> dict[str, Job]:
    """Return the ``sql`` job and all jobs exported by the plan and streaming packages, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        importlib.import_module(module.name) for module in modules if module.ispkg
    ]
    exported_jobs = {
        name: getattr(package, name)
        for package in [*packages, streaming]
        for name in package.__all__
    }
    return {"sql": sql} | exported_jobs


def build_parser() -> argparse.ArgumentParser:
    return build_jobs_parser(
        available_jobs(), "perfdelta", "Performance-regression analytics on Spark."
    )


def build_jobs_parser(
    jobs: Mapping[str, Job], program: str, description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder that holds the tables as NAME.parquet",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the job's rows; without it, the first are printed",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter of a primitive type. Other types can only be passed from Python."""
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.name == "target":
        subparser.add_argument(
            flag,
            required=True,
            help="folder that the tables are written to; may be the source",
        )
    elif parameter.default is parameter.empty:
        subparser.add_argument(flag, type=param_type, required=True)
    elif param_type in (str, int, float):
        subparser.add_argument(
            flag,
            type=param_type,
            default=parameter.default,
            help="default: %(default)s",
        )
