"""Command-line interface: one subcommand per job, with its keyword arguments as options."""

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime, time, timedelta
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from pipewatch.folders import clear_scratch
from pipewatch.jobs import Job, discover_jobs
from pipewatch.session import build_session
from pipewatch.settings import DEFAULT_EMAIL_CONFIG
from pipewatch.storage.outbox import Outbox

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

# Options whose default is relative to the current time: name -> (lookback, help text).
_RELATIVE_TIME_DEFAULTS = {
    "as_of": (timedelta(0), "now"),
    "learn_before": (timedelta(7), "a week ago"),
}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def span(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``1.5h`` or ``7d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


_TYPE_PARSERS = {
    datetime: moment,
    timedelta: span,
    date: date.fromisoformat,
    time: time.fromisoformat,
}


def _get_keyword_only_params(job: Job) -> Iterator[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return (param for param in params if param.kind is param.KEYWORD_ONLY)


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: object
) -> None:
    if isinstance(kind, UnionType):
        (kind,) = (member for member in get_args(kind) if member is not NoneType)
    default_label = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    kwargs: dict[str, Any] = {
        "default": default,
        "help": f"default: {default_label}" if default_label else None,
    }
    if name in _RELATIVE_TIME_DEFAULTS:
        lookback, default_label = _RELATIVE_TIME_DEFAULTS[name]
        now = datetime.now(UTC).replace(microsecond=0)
        kwargs = {"default": now - lookback, "help": f"default: {default_label}"}
    if get_origin(kind) in (Sequence, tuple):
        kwargs["nargs"], kind = "*", get_args(kind)[0]
    if kind is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif get_origin(kind) is Literal:
        kwargs["choices"] = get_args(kind)
    else:
        kwargs |= {
            "type": _TYPE_PARSERS.get(kind, kind),
            "metavar": kind.__name__.upper(),
        }
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _add_common_arguments(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "source", help="input folder, catalog:<database> or JDBC URL"
    )
    subparser.add_argument(
        "--output", help="new folder for the result; else some rows are shown"
    )
    subparser.add_argument(
        "--failure-outbox", help="table to alert in if this job itself fails"
    )
    subparser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting, which also overrides those of pipewatch.session",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Dataclass parameters, such as the deadline, get one option per field."""
    parser = argparse.ArgumentParser(
        "pipewatch", description="Run a monitoring job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_common_arguments(subparser)
        for param in _get_keyword_only_params(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def get_job_options(arguments: argparse.Namespace) -> dict[str, object]:
    """Return the keyword arguments for the selected job."""

    def get_argument(name: str) -> object:
        value = getattr(arguments, name)
        return tuple(value) if isinstance(value, list) else value

    options = {}
    for param in _get_keyword_only_params(arguments.job):
        if dataclasses.is_dataclass(param.default):
            fields = {
                name: get_argument(name) for name in dataclasses.asdict(param.default)
            }
            options[param.name] = dataclasses.replace(param.default, **fields)
        else:
            options[param.name] = get_argument(param.name)
    return options


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = get_job_options(arguments)
    alert_context = nullcontext()
    if arguments.failure_outbox:
        outbox = Outbox(
            spark,
            arguments.failure_outbox,
            options.get("mailing", DEFAULT_EMAIL_CONFIG),
        )
        alert_context = outbox.alert_on_error(arguments.job.__name__, datetime.now(UTC))
    with alert_context:
        result_df = arguments.job(spark, arguments.source, **options)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its intermediate results."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pipewatch").setLevel(logging.INFO)
    spark = build_session(f"pipewatch {arguments.job.__name__}", dict(arguments.conf))
    try:
        _run_job(spark, arguments)
    finally:
        clear_scratch(spark)
