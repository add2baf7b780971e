"""Command-line interface: ``python -m lotwise <job> <data_dir> [options]``.

Each job's options come from its function signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from lotwise import jobs, models, streaming
from lotwise.jobs import service
from lotwise.jobs.digest import broadcast_digest
from lotwise.runtime import build_session
from lotwise.sources.files import FORMAT_OPTIONS
from lotwise.sources.state import State


def _truth(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text == "true"


_CONVERTERS = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "str": str,
    "bool": _truth,
}

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in the ``jobs``, ``streaming`` and ``models`` packages, keyed by name."""
    return discover_jobs(
        import_module(module.name)
        for package in (jobs, streaming, models)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_jobs_with_defaults() -> dict[str, Job]:
    """Return the jobs whose only required arguments are ``spark`` and ``data_dir``."""
    return {
        name: job
        for name, job in get_all_jobs().items()
        if all(option.default is not option.empty for option in _get_job_options(job))
    }


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_name, *other_types = parameter.annotation.split(" | ")
    required = parameter.default is parameter.empty

    def value(text: str):
        return (
            None
            if text == "none" and "None" in other_types
            else _CONVERTERS[type_name](text)
        )

    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=value,
        metavar=type_name.upper(),
        required=required,
        default=argparse.SUPPRESS,
        help="required" if required else f"default: {parameter.default}",
    )


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotwise",
        description="Run a job on a folder of tables. @FILE reads arguments from a file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted(offered.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
    return parser


def _latest_exit_code(daily_status_df: DataFrame) -> int:
    return daily_status_df.agg(max_by("exit_code", "run_date")).first()[0] or 0


def _broadcast_status(state: State) -> int:
    status = state.delivery_status
    return _latest_exit_code(
        status.read("run_date date, exit_code int", status.latest_days())
    )


# Jobs whose exit status is derived from their persisted state.
_EXIT_STATUS_READERS = {
    broadcast_digest: _broadcast_status,
    service.subscription_service: service.exit_status,
}


def _run_job(job: Job, spark: SparkSession, options: dict) -> tuple[DataFrame, int]:
    """Run a job and return its result and exit status."""
    if job not in _EXIT_STATUS_READERS:
        result_df = job(spark, **options)
        return result_df, (
            _latest_exit_code(result_df) if "exit_code" in result_df.columns else 0
        )
    state = State(spark, options["data_dir"], options.get("out_dir"))
    return job(spark, **{**options, "out_dir": state.out}), _EXIT_STATUS_READERS[job](
        state
    )


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job selected from ``offered`` (default: all jobs) and show or save its result.

    Jobs that run or evaluate daily broadcasts report failed deliveries through the exit status.
    """
    options = vars(_build_parser(offered or get_all_jobs()).parse_args(argv))
    job, path, output_format = (options.pop(name) for name in ("job", "save", "format"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotwise").setLevel(logging.INFO)
    result_df, status = _run_job(job, build_session(), options)
    if path:
        result_df.write.format(output_format).options(
            **FORMAT_OPTIONS[output_format]
        ).save(path)
    else:
        result_df.show(truncate=60)
    return status
