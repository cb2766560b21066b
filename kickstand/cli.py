"""Command-line interface: parses options, runs one of the `commands` and prints its result."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from kickstand.catalog import QUERIES
from kickstand.commands import COMMANDS, LIVE_VIEWS, ModelTestsFailed
from kickstand.plans.stations.pages import StationNotFound
from kickstand.plans.tasks.relay import RelayTimeout
from kickstand.session import build_session
from kickstand.sources.tables import Tables
from kickstand.sources.trip_files import LandedFiles
from kickstand.storage.lake import TripLake
from kickstand.storage.staging import retry_on_conflict
from kickstand.storage.warehouse import Warehouse
from kickstand.streaming.runner import Pace

_OPTIONS = {
    "warehouse": {"help": "root folder of the warehouse tables"},
    "data": {"help": "folder of exports and raw inputs, each as <table>.parquet"},
    "lake": {"help": "root folder of the trip lake"},
    "trip_files": {
        "help": "folder of unpacked CSV archives, read instead of trip_csv_lines"
    },
    "topics": {"help": "kafka://<servers>, or a folder that holds the topics"},
    "year": {"type": int},
    "month": {"type": int},
    "step": {"choices": ("clean", "load", "weather"), "help": "run only this step"},
    "keep_days": {"type": int, "help": "days that stay live (default: %(default)s)"},
    "every": {"help": "keep running at this interval, such as '30 seconds'"},
    "view": {
        "choices": tuple(LIVE_VIEWS),
        "nargs": "*",
        "help": "live views to keep current",
    },
    "batch_rows": {
        "type": int,
        "help": "rows per batch; more are deferred (default: %(default)s)",
    },
    "timeout": {
        "type": float,
        "help": "seconds of refusals before failing (default: %(default)s)",
    },
    "label": {
        "help": "name of the import, which runs only once (default: %(default)s)"
    },
    "start": {"help": "first instant, as ISO 8601; UTC unless it names an offset"},
    "end": {"help": "instant before which the range ends"},
    "station": {"help": "station id; for demand, the station number that trips use"},
    "cursor": {"help": "next_cursor of the previous page"},
    "size": {
        "type": int,
        "help": "rows per page, from 1 to 200 (default: %(default)s)",
    },
    "name": {"choices": tuple(QUERIES), "metavar": "QUERY", "help": "see list-queries"},
    "model": {"help": "folder of the dock-out model; training needs a new one"},
    "statement": {
        "help": "a SELECT over trips, stations, stg_trips, station_hourly_demand, ..."
    },
    "output": {"help": "new folder to save the rows in, as Parquet"},
}

# Path options, mapped to the class that wraps the path before it is passed to a command.
_FOLDERS = {
    "warehouse": Warehouse,
    "data": Tables,
    "lake": TripLake,
    "trip_files": LandedFiles,
}

_EXPECTED_FAILURES = (
    ValueError,
    AnalysisException,
    StationNotFound,
    ModelTestsFailed,
    RelayTimeout,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per command parameter."""
    parser = argparse.ArgumentParser(
        "kickstand", description="Bike-share data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        params = dict(inspect.signature(command).parameters)
        if params.pop("pace", None):
            params |= inspect.signature(Pace).parameters
        for param in params.values():
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is param.empty,
                default=param.default,
                **_OPTIONS[param.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on invalid input, timeout or failed model tests."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kickstand").setLevel(logging.INFO)
    for name, wrapper_cls in _FOLDERS.items():
        if options.get(name):
            options[name] = wrapper_cls(build_session(), options[name])
    if "every" in options:
        options["pace"] = Pace(*map(options.pop, Pace._fields))
    try:
        _print_result(retry_on_conflict(lambda: command(**options)))
    except _EXPECTED_FAILURES as error:
        print(f"kickstand: {error}", file=sys.stderr)
        return 1
    return 0


def _print_result(result: DataFrame | Iterable[dict] | dict | None) -> None:
    if isinstance(result, DataFrame):
        json_df = result.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in json_df.toLocalIterator():
            print(line)
    elif result is not None:
        for record in [result] if isinstance(result, dict) else result:
            print(json.dumps(record), flush=True)
