"""Run any job from the command line: `python -m freightmart JOB SOURCE [options]`."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from freightmart.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

_PACKAGES = (
    "ingest",
    "quality",
    "changes",
    "plans",
    "warehouse",
    "reports",
    "operations",
    "network",
    "learning",
    "streaming",
)

_OPTION_HELP = {
    "source": "where the input is",
    "target": "where to write; without it, the job is a trial run that keeps nothing",
    "as_of": "the reporting day as yyyy-mm-dd (default: today)",
    "clock": "the time that changed rows are stamped with (default: now)",
    "run_id": "the run's id; give that of a stopped run to finish it",
    "tables": "where the operational tables are",
    "warehouse": "where the warehouse is",
    "export": "where the export goes",
}


def discover_jobs() -> Jobs:
    """Import each package's `jobs` module and return all jobs, keyed by name."""
    return collect_jobs(
        *(import_module(f"freightmart.{package}.jobs") for package in _PACKAGES)
    )


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named in the arguments, and show or save its result."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    job, output_path, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="freightmart")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="save the whole result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print (default: 50)"
        )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = {"help": _OPTION_HELP.get(parameter.name)}
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **kwargs)
        return
    kwargs["default"] = parameter.default
    if parameter.annotation in (date, datetime):
        kwargs |= {
            "type": parameter.annotation.fromisoformat,
            "default": parameter.annotation.today(),
        }
    elif parameter.annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif parameter.annotation in (int, float):
        kwargs["type"] = parameter.annotation
    subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
