"""Argument parsing and command dispatch.

A command is a plain function. Positional parameters become positional arguments, and keyword-only
parameters become options. Store, topic and DataFrame parameters are resolved from location strings.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from enum import EnumType
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyhouse import __version__
from tallyhouse.cli import batch, locations, streams
from tallyhouse.cli.locations import LocationError, Locations, read_connections
from tallyhouse.session import build_session
from tallyhouse.sources.store import Store
from tallyhouse.sources.topics import Topic


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    description = "Retail, ledger and event data jobs on Apache Spark."
    run_command(
        build_parser("tallyhouse", description, (*batch.COMMANDS, *streams.COMMANDS)),
        argv,
    )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    args = parser.parse_args(argv)
    parameters = inspect.signature(args.run).parameters
    if not parameters:
        return args.run()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    connections = read_connections(args.connections) if args.connections else {}
    spark = build_session(f"tallyhouse {args.command}", dict(args.conf))
    csv_options = args.separator, not args.split_files, args.date_patterns
    resolver = Locations(spark, connections, *csv_options)
    try:
        command_kwargs = {
            name: _resolve_argument(
                getattr(args, name), _declared_type(parameter), name, resolver
            )
            for name, parameter in parameters.items()
        }
    except LocationError as error:
        parser.error(str(error))
    args.run(**command_kwargs)


def build_parser(
    program: str, description: str, commands: Sequence[Callable[..., None]]
) -> argparse.ArgumentParser:
    help_options = {
        "formatter_class": argparse.RawDescriptionHelpFormatter,
        "epilog": locations.HELP,
    }
    parser = argparse.ArgumentParser(program, description=description, **help_options)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in commands:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
            **help_options,
        )
        for parameter in inspect.signature(command).parameters.values():
            _add_argument(subparser, parameter)
        _add_shared_options(subparser)
        subparser.set_defaults(run=command)
    return parser


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("options of every command").add_argument
    add(
        "--connections",
        metavar="FILE",
        help="TOML file of named locations and their options",
    )
    add(
        "--separator",
        default=",",
        help="field separator of CSV files (default: a comma)",
    )
    add(
        "--split-files",
        action="store_true",
        help="let several tasks share a large CSV file; no value may then hold a line break",
    )
    add(
        "--date-patterns",
        nargs="+",
        default=(),
        metavar="PATTERN",
        help="how CSV files write dates, such as dd.MM.yyyy (default: year-month-day)",
    )
    add(
        "--conf",
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = _declared_type(parameter)
    default = parameter.default
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(
            parameter.name,
            type=_get_type_parser(param_type),
            metavar=parameter.name.upper(),
        )
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        is_sequence = get_origin(param_type) is Sequence
        parser.add_argument(
            option,
            type=_get_type_parser(
                get_args(param_type)[0] if is_sequence else param_type
            ),
            nargs="+" if is_sequence else None,
            default=default,
            help=None if default in (None, ()) else "default: %(default)s",
        )


def _declared_type(parameter: inspect.Parameter) -> type:
    annotation = parameter.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _get_type_parser(param_type: type) -> Callable[[str], object]:
    parsers = {
        int: int,
        float: float,
        Decimal: amount,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        tuple[str, str]: pair,
    }
    return (
        param_type if isinstance(param_type, EnumType) else parsers.get(param_type, str)
    )


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def pair(text: str) -> tuple[str, str]:
    key, delimiter, value = text.partition("=")
    if not delimiter:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _resolve_argument(
    value: object, param_type: type, name: str, resolver: Locations
) -> object:
    if value is None or get_origin(param_type) is not None:
        return value
    if param_type is locations.CsvFile:
        return resolver.csv_file(value)
    if param_type is DataFrame:
        return resolver.table(value)
    if not issubclass(param_type, (Store, Topic)):
        return value
    resolved = (
        resolver.store(value)
        if issubclass(param_type, Store)
        else resolver.topic(value)
    )
    if not isinstance(resolved, param_type):
        raise LocationError(
            f"{name.upper()} cannot be a {type(resolved).__name__} for this job."
        )
    return resolved
