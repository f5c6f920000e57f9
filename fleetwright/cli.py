"""Command-line interface that runs a built-in query, exposing its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime, time, timedelta
from typing import get_args, get_origin, get_type_hints

from fleetwright.registry import QueryRegistry, get_database_jobs, get_builtin_queries
from fleetwright.session import build_session

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

_INPUTS = {
    "data_dir": "the folder of the landed tables",
    "connections": "a TOML file that names the database connections",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``10m``, ``41h`` or ``7d``."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(f"not a duration: {text}")
    return timedelta(**{_DURATION_UNITS[text[-1]]: int(text[:-1])})


_PARSERS = {
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
    timedelta: duration,
}


def build_parser(queries: QueryRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, defaulting to the fleet queries and jobs."""
    parser = argparse.ArgumentParser(prog="fleetwright", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in (queries or get_builtin_queries() | get_database_jobs()).items():
        description = inspect.getdoc(query)
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(query=query)
        (input_param,) = _INPUTS.keys() & inspect.signature(query).parameters
        command.add_argument(input_param, help=_INPUTS[input_param])
        command.add_argument(
            "--output", help="a new folder for the result; else a few rows are shown"
        )
        _add_options(command, query)
    return parser


def main(
    argv: Sequence[str] | None = None, queries: QueryRegistry | None = None
) -> None:
    """Parse the command-line arguments and run the selected query."""
    options = vars(build_parser(queries).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetwright").setLevel(logging.INFO)

    result_df = query(build_session(), **options)
    if output_path is None:
        result_df.show()
    else:
        result_df.write.parquet(output_path)


def _add_options(command: argparse.ArgumentParser, query: Callable) -> None:
    hints = get_type_hints(query)
    defaults = query.__kwdefaults__ or {}
    for name in inspect.getfullargspec(query).kwonlyargs:
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        default = defaults.get(name)
        if hint is bool:
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
            continue
        arg_type = next(iter(get_args(hint)), hint)
        # Always require run_time so that omitting it cannot silently use the query's fixed default.
        required = name == "run_time" or name not in defaults
        command.add_argument(
            flag,
            type=_PARSERS.get(arg_type, arg_type),
            nargs="*" if get_origin(hint) is Sequence else None,
            required=required,
            default=default,
            help=None if required or default in (None, ()) else f"default: {default}",
        )
