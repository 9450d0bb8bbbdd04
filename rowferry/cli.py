"""Command-line interface. Each command's arguments are derived from its function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry.addresses import AddressResolver
from rowferry.commands import COMMANDS, REPORTS, STREAMS
from rowferry.errors import UnknownDatabaseError
from rowferry.jobs.related import ParentChildTables
from rowferry.operators.changes import ChangeLog
from rowferry.schemas import Schema
from rowferry.session import build_session
from rowferry.sources.base import Source
from rowferry.sources.database import Database
from rowferry.streaming.portions import drain, follow, read_arriving_files
from rowferry.streaming.replica import Replica
from rowferry.tables.base import Load, Table
from rowferry.tables.jdbc import JdbcTable

_DESCRIPTION = """Copy, verify and keep relational tables in step. A table is a path, or db:ALIAS:TABLE
for one in the database whose JDBC URL is in the environment variable ROWFERRY_ALIAS_URL. Further
variables ROWFERRY_ALIAS_NAME give JDBC options such as USER and PASSWORD."""

# add_argument kwargs by type annotation. Parameters of other types keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    **dict.fromkeys([str, str | None], {}),
    **dict.fromkeys([int, int | None], {"type": int}),
    **dict.fromkeys([Sequence[str], Sequence[str] | None], {"nargs": "+"}),
    **dict.fromkeys([Source, Table], {"help": "a path or db:ALIAS:TABLE"}),
    **dict.fromkeys(
        [Schema, Schema | None], {"help": "such as 'id bigint, name varchar(100)'"}
    ),
    **dict.fromkeys(
        [Load, Load | None], {"type": Load, "help": "a name that takes effect once"}
    ),
    DataFrame: {
        "help": "a path, text:FOLDER, or db:ALIAS:TABLE with :KEY for a parallel read"
    },
    JdbcTable: {"help": "db:ALIAS:TABLE"},
    Database: {"help": "an ALIAS"},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat, "help": "such as 2024-03-05T12:00"},
}
# Parameters of these types are expanded into one CLI argument per field.
_COMPOSITE_PARAM_TYPES = (ChangeLog, ParentChildTables, Replica)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, report and stream."""
    parser = argparse.ArgumentParser(prog="rowferry", description=_DESCRIPTION)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, func in COMMANDS.items():
        help_text = inspect.getdoc(func).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        _add_parameters(subparser, func)
        if name in REPORTS:
            subparser.add_argument(
                "--to", help="store all rows in this new Parquet folder"
            )
        if name in STREAMS:
            subparser.add_argument(
                "--stream-schema", required=True, help="of the arriving files"
            )
            subparser.add_argument(
                "--follow", action="store_true", help="keep waiting for files"
            )
        _add_database_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, resolve table addresses and run the command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    options["spark"] = build_session(f"rowferry {options['command']}")
    options["addresses"] = AddressResolver(
        *(options[field.name] for field in fields(AddressResolver))
    )
    options["run"] = follow if options.get("follow") else drain
    try:
        _handle_result(
            _call_with_options(COMMANDS[options["command"]], options), options
        )
    except UnknownDatabaseError as error:
        raise SystemExit(f"rowferry: {error}") from None


def _add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
        if parameter.annotation in _COMPOSITE_PARAM_TYPES:
            _add_parameters(parser, parameter.annotation)
        elif kwargs is not None and parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
        elif kwargs is not None:
            kwargs = {
                "help": "default: %(default)s",
                "default": parameter.default,
                **kwargs,
            }
            parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("databases").add_argument
    add(
        "--readers",
        type=int,
        default=AddressResolver.readers,
        help="connections that read at once",
    )
    add(
        "--writers",
        type=int,
        default=AddressResolver.writers,
        help="connections that write at once",
    )
    add(
        "--batch-size",
        type=int,
        default=AddressResolver.batch_size,
        help="rows per fetch and insert",
    )
    add(
        "--direct",
        dest="staged",
        action="store_false",
        help="append without a staging table",
    )
    flag_kwargs = {
        "action": argparse.BooleanOptionalAction,
        "default": AddressResolver.balanced,
    }
    add(
        "--balanced",
        **flag_kwargs,
        help="split reads by row count instead of key width",
    )
    add(
        "--spread-by",
        help="an integer SQL expression that divides the rows of a hot key",
    )


def _call_with_options(func: Callable, options: Mapping[str, Any]) -> Any:
    kwargs = {}
    for name, parameter in inspect.signature(func).parameters.items():
        if parameter.annotation in _COMPOSITE_PARAM_TYPES:
            kwargs[name] = _call_with_options(parameter.annotation, options)
        elif name in options:
            kwargs[name] = _resolve_argument(
                options[name], parameter.annotation, options
            )
    return func(**kwargs)


def _resolve_argument(value: Any, param_type: Any, options: Mapping[str, Any]) -> Any:
    resolver = options["addresses"]
    if param_type is DataFrame and options["command"] in STREAMS:
        return read_arriving_files(resolver.spark, value, options["stream_schema"])
    if param_type is DataFrame:
        return resolver.rows(value)
    if param_type is Source:
        return resolver.source(value)
    if param_type is Database:
        return resolver.database(value)
    return resolver.table(value) if param_type in (Table, JdbcTable) else value


def _handle_result(result: Any, options: Mapping[str, Any]) -> None:
    match result:
        case DataStreamWriter():
            options["run"](result)
        case DataFrame() if options["to"]:
            result.write.parquet(options["to"])
        case DataFrame():
            result.show(100, truncate=False)
        case list():
            print(*result, sep="\n")
        case _ if result is not None:
            print(result)
