"""Command-line interface: ``python -m accountloom JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from accountloom.identity.points import MatchRule, Ruleset
from accountloom.model.mapping import SourceMapping, override_source_columns
from accountloom.registry import Job, discover_jobs, summary
from accountloom.session import build_session
from accountloom.sources.raw import InputSchemaError
from accountloom.sources.store import Store

EXIT_CHECK_FAILED = 1
EXIT_INVALID_INPUT = 2

_LOCATION_PARAMETERS = ("spark", "input_dir", "output_dir")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job, write its result and return the exit code."""
    jobs = jobs or discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(args.master)
    job = jobs[args.job]
    arg_values = {"spark": spark, **vars(args)}
    try:
        result = job(
            **{name: arg_values[name] for name in inspect.signature(job).parameters}
        )
    except (FileNotFoundError, InputSchemaError) as error:
        print(f"accountloom {args.job}: error: {error}", file=sys.stderr)
        return EXIT_INVALID_INPUT

    table = Store(spark, args.output_dir).table(f"results/{args.job}")
    stored_result = table.replace(result)
    if args.show:
        stored_result.show(args.show)
    print(f"{stored_result.count()} rows in {table.locations()[0]}")
    return EXIT_CHECK_FAILED if _has_failed(stored_result) else 0


def _has_failed(result: DataFrame) -> bool:
    """Return whether the result reports a failed check in its ``passed`` column, if it has one."""
    return "passed" in result.columns and not result.filter("NOT passed").isEmpty()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="accountloom", description="Run a data job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--input", dest="input_dir", required=True, help="the raw tables"
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="the store"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=0, help="result rows to print"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job-specific parameter, such as a date or seed."""
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in _LOCATION_PARAMETERS:
            param_type, *_ = get_args(type_hints[name]) or [type_hints[name]]
            parse = _PARSERS.get(param_type)
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=partial(_parse_argument, parse) if parse else param_type,
                default=parameter.default,
                help=parse.__doc__ if parse else f"default: {parameter.default}",
            )


def _parse_argument(parse: Callable[[str], object], text: str) -> object:
    try:
        return parse(text)
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{error}. Expected: {parse.__doc__}"
        ) from None


def _parse_date(text: str) -> date:
    """A date like 2025-03-31."""
    return date.fromisoformat(text)


def _parse_datetime(text: str) -> datetime:
    """A time like 2025-04-02T00:00."""
    return datetime.fromisoformat(text)


def _parse_mappings(text: str) -> list[SourceMapping]:
    """Renamed source columns by model and field, like {"individual": {"contact_email": "mail"}}."""
    return override_source_columns(json.loads(text))


def _parse_rulesets(text: str) -> list[Ruleset]:
    """Rules by name, like {"phones": [{"kind": "phone", "form": "digits", "max_holders": 5}]}."""
    ruleset_specs = json.loads(text).items()
    return [
        Ruleset(name, [MatchRule(**rule) for rule in rules])
        for name, rules in ruleset_specs
    ]


_PARSERS = {
    date: _parse_date,
    datetime: _parse_datetime,
    SourceMapping: _parse_mappings,
    Ruleset: _parse_rulesets,
}
