"""Command-line interface: `python -m cohortloom JOB [options]`."""

import argparse
import inspect
from collections.abc import Sequence
from enum import EnumType

from cohortloom.config import (
    ConfigError,
    is_list_type,
    load_config,
    get_option_types,
    resolve_job_options,
)
from cohortloom.jobs import JOBS
from cohortloom.session import build_session
from cohortloom.sources.database import Database
from cohortloom.sources.files import save_table


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Cohort analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--config", default=None, help="TOML file with options")
        input_group = subparser.add_mutually_exclusive_group()
        input_group.add_argument("--data", help="folder of the input")
        input_group.add_argument(
            "--namespace", help="catalog schema of the input tables"
        )
        subparser.add_argument(
            "--save", default=None, help="folder to save the result in as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default 20)"
        )
        options_group = subparser.add_argument_group("job options")
        for option, kind in get_option_types(job).items():
            # Database connections include a password, so they can only be set in the config file.
            if kind is not Database:
                options_group.add_argument(
                    f"--{option.replace('_', '-')}", **_get_argparse_kwargs(kind)
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    try:
        config = load_config(args["config"])
        data, options = resolve_job_options(args["job"], config, args)
    except (ConfigError, OSError) as error:
        parser.error(str(error))

    spark = build_session(f"cohortloom {args['job']}", config.get("spark"))
    result_df = JOBS[args["job"]](spark, data, **options)
    if args["save"]:
        result_df = save_table(result_df, args["save"])
    if args["show"]:
        result_df.show(args["show"])


def _get_argparse_kwargs(kind: type) -> dict:
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if is_list_type(kind):
        return {"nargs": "+", "metavar": "NAME"}
    if isinstance(kind, EnumType):
        return {"choices": [member.value for member in kind]}
    return {"metavar": kind.__name__.upper()}
