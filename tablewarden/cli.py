"""Extract and migrate relational databases, and analyse the servers that they run on."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tablewarden.commands import COMMANDS
from tablewarden.jobs import Job, get_all_jobs
from tablewarden.plans.parallel import PartialFailure
from tablewarden.session import build_session
from tablewarden.sources.files import publish_parquet
from tablewarden.sources.journal import WriteConflictError

log = logging.getLogger(__name__)

# EX_TEMPFAIL: the conventional exit code that tells a scheduler to retry later.
EXIT_CODE_LEASE_HELD = 75

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
# Help text for options whose names are not self-explanatory.
_OPTION_HELP = {
    "columns": "lookup columns, separated by commas",
    "data_dir": "folder that holds each table as <name>.parquet",
    "definitions": "TOML file of metric definitions",
    "load_id": "name under which the target remembers this load",
    "logical_time": "start of the day that the run is for, with a zone, as in 2026-06-30T20:00Z",
    "login": "TOML file of JDBC options such as user and password",
    "marks_table": "source table of (table_name, last_id) rows to take the first marks from",
    "now": "time of the run on the source's clock",
    "order": "range, or zorder for lookups by any one of the columns",
    "output": "folder to publish into",
    "partition_by": "columns, separated by commas",
    "reload_from": "load the exports from this date on again, as after a backfill",
    "settings": "TOML file that gives each table its extract strategy",
    "split_columns": "number or date columns, separated by commas; later ones split a frequent value of earlier ones",
    "stream": "output folder of the stream",
    "table_names": "tables that the stream reads, separated by commas",
    "tables": "TOML file that gives each table its extract mode, column types and partitions",
    "threshold": "lock waits from which a scrape counts as high",
    "week_of": "publish only the ISO week of this date",
    "write_back": "take every mark from the marks table, and write new marks there",
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablewarden").setLevel(logging.INFO)
    options = vars((parser or build_cli_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    except PartialFailure as failure:
        log.error(
            "%s (completed: %s)",
            failure,
            ", ".join(map(str, failure.completed)) or "nothing",
        )
        return 1
    except WriteConflictError as conflict:
        log.error("%s", conflict)
        return EXIT_CODE_LEASE_HELD
    if save_path:
        publish_parquet(result_df, save_path)
    else:
        result_df.show(num_rows, truncate=100)
    return 0


def build_cli_parser() -> argparse.ArgumentParser:
    return build_job_parser("tablewarden", __doc__, {**COMMANDS, **get_all_jobs()})


def build_job_parser(
    program: str, description: str, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print when not saving",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP.get(parameter.name, "")
    if parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        subparser.add_argument(
            flag,
            type=_get_option_parser(parameter.annotation),
            required=True,
            help=help_text,
        )
    else:
        help_text = (
            help_text
            if parameter.default is None
            else f"{help_text} (default: %(default)s)"
        )
        subparser.add_argument(
            flag,
            type=_get_option_parser(parameter.annotation),
            default=parameter.default,
            help=help_text,
        )


def _get_option_parser(annotation: type) -> Callable[[str], object]:
    """Return the function that parses an option's value. For a union such as ``date | None``, use the first type."""
    return _PARSERS.get((*typing.get_args(annotation), annotation)[0], str)
