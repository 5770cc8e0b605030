"""Command-line interface. Each function in :data:`claimtide.commands.COMMANDS` is a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from claimtide.commands import COMMANDS, StaleSource, UsageError
from claimtide.plans.daily import GateClosed
from claimtide.plans.gates import ChecksFailed
from claimtide.runtime.session import build_session
from claimtide.sources.lake import Lake

log = logging.getLogger("claimtide")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for a failed data check, 2 for a usage error."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(f"claimtide {command.__name__}")
    context = (
        Lake(spark, options.pop("lake"), dict(options.pop("names")))
        if "lake" in options
        else spark
    )
    try:
        command(context, **options)
    except (ChecksFailed, GateClosed, StaleSource) as exc:
        log.error("%s", exc)
        return 1
    except UsageError as exc:
        log.error("%s", exc)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimtide", description="Health-insurance claim analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        context, *parameters = inspect.signature(command).parameters.values()
        if context.annotation is Lake:
            subparser.add_argument(
                "lake", help="the folder that holds the tables, or catalog:DATABASE"
            )
            subparser.add_argument(
                "--name",
                dest="names",
                action="append",
                default=[],
                type=_renaming,
                metavar="USUAL=DATABASE.NAME",
                help="in the catalog, another name for a table or view; may be repeated",
            )
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for a parameter annotated with its type and help text.

    Parameters without a default are positional. A positional argument is optional if its type allows ``None``.
    """
    arg_type, help_text = get_args(parameter.annotation)
    is_optional = type(None) in get_args(arg_type)
    if get_origin(arg_type) is Literal:
        kwargs = {"choices": get_args(arg_type)}
    elif arg_type is bool:
        kwargs = {"action": "store_true"}
    else:
        arg_type, *_ = get_args(arg_type) or (arg_type,)
        kwargs = {"type": _utc_time if arg_type is datetime else arg_type}

    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, nargs="?" if is_optional else None, help=help_text, **kwargs
        )
    else:
        help_text += f" (default: {parameter.default})" if parameter.default else ""
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=help_text,
            **kwargs,
        )


def _renaming(text: str) -> tuple[str, str]:
    default_name, override = text.split("=")
    return default_name, override


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
