"""Run a job from the command line: ``python -m reelwise JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from reelwise.jobs import all_jobs
from reelwise.session import build_session
from reelwise.sources.releases import Table

_LOCATIONS = ("spark", "data_dir", "output_dir")


def _get_parameter_defaults(job: Callable) -> dict[str, Any]:
    return {
        name: param.default
        for name, param in inspect.signature(job).parameters.items()
        if name not in _LOCATIONS
    }


def get_job_settings(job: Callable) -> dict[str, Any]:
    """Return a job's settings and their defaults, flattening dataclass parameters into individual settings."""
    settings = {}
    for name, default in _get_parameter_defaults(job).items():
        settings.update(
            dataclasses.asdict(default)
            if dataclasses.is_dataclass(default)
            else {name: default}
        )
    return settings


def _parse_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def parse_job_arguments(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into kwargs for ``job``. Values are parsed as JSON, falling back to strings."""
    overrides = {
        name: _parse_value(text)
        for name, _, text in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := sorted(overrides.keys() - get_job_settings(job).keys()):
        raise ValueError(
            f"{job.__name__} has no setting {', '.join(unknown)}; it has {list(get_job_settings(job))}"
        )
    kwargs = {}
    for name, default in _get_parameter_defaults(job).items():
        if dataclasses.is_dataclass(default):
            kwargs[name] = dataclasses.replace(
                default,
                **{key: overrides[key] for key in vars(default) if key in overrides},
            )
        else:
            kwargs[name] = overrides.get(name, default)
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Spark jobs of a hybrid movie recommender."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        settings_help = ", ".join(
            f"{key}={json.dumps(value)}" for key, value in get_job_settings(job).items()
        )
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output",
            help="folder for the job's tables; its result goes to results/JOB in there",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=settings_help or "none",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, publish its result if ``--output`` is set, and print the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = all_jobs()[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.input, **job_kwargs)
    if args.output:
        result_df = Table(spark, f"{args.output}/results/{args.job}").replace(result_df)
    if args.show:
        result_df.show(args.show, truncate=60)
