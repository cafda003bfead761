"""CLI: ``fleetbell JOB --data-dir FOLDER [options]``. Options are generated from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from fleetbell.catalog import all_jobs
from fleetbell.interval import Interval
from fleetbell.session import build_session
from fleetbell.sinks.transports import HTTP, Transport

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one of ``jobs`` (default: the fleet jobs), then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(build_session(f"fleetbell {job.__name__}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fleetbell", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_cli_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
    return parser


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=(
            "required"
            if required
            else f"default: {parameter.default}".replace("%", "%%")
        ),
        **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
    )


def moment(text: str) -> datetime:
    """Parse 'now' or an ISO timestamp, assuming UTC if no offset is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def transport(text: str) -> Transport | None:
    """Parse a transport name: 'http' posts notifications, and 'none' leaves them pending in the outbox."""
    if text not in ("http", "none"):
        raise argparse.ArgumentTypeError("choose 'http' or 'none'")
    return HTTP if text == "http" else None


# Maps a job parameter's type annotation to its add_argument() kwargs.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": moment, "metavar": "{now,ISO_TIME}"},
    datetime | None: {"type": moment, "metavar": "{now,ISO_TIME}"},
    Interval: {"type": Interval.parse, "metavar": "'N UNITS'"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Transport | None: {"type": transport, "metavar": "{http,none}"},
}
