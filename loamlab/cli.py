"""Command-line interface: `python -m loamlab JOB --input DIR --output DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loamlab.jobs import (
    assays,
    audits,
    deliveries,
    exploration,
    incubation,
    master,
    models,
    omics,
    summaries,
)
from loamlab.session import build_session
from loamlab.sources.tables import OutputFolder
from loamlab.streaming import jobs as streams

_JOB_MODULES = (
    assays,
    master,
    omics,
    incubation,
    deliveries,
    exploration,
    summaries,
    models,
    audits,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `input_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it takes no `output_dir`, write its result to a table named after the job."""
    options = vars(_parser().parse_args(argv))
    name, spark = options.pop("job"), build_session()
    job = all_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, **options)
    else:
        output = OutputFolder(spark, options.pop("output_dir"))
        result = output.save(name, job(spark, **options))
    print(f"{name}: {result.count()} rows")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loamlab", description="Spark jobs for soil laboratory data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", dest="input_dir", required=True, help="folder of raw tables"
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder of saved tables"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                arg_kwargs = _argparse_kwargs(type_hints[parameter.name])
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_kwargs,
                )
    return parser


def _argparse_kwargs(type_hint: type) -> dict:
    if type_hint is bool:
        return {"action": "store_true"}
    value_type = (typing.get_args(type_hint) or [type_hint])[0]
    return {
        "type": value_type,
        "nargs": "*" if typing.get_origin(type_hint) is Sequence else None,
    }
