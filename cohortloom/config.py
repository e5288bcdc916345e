"""Job option discovery and parsing, from command-line strings and TOML config files."""

import inspect
import os
import tomllib
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from types import NoneType, UnionType
from typing import get_args, get_origin

from cohortloom.jobs import JOBS
from cohortloom.plans.close import weekly_close_run
from cohortloom.plans.reports import build_report, export_report
from cohortloom.sources.database import Database
from cohortloom.sources.tables import Location, Namespace

# Keys that specify the input location, in order of precedence.
INPUT_KEYS = ("data", "namespace", "database")

# Maps the name of a job's **kwargs parameter to the function those options are forwarded to.
FORWARDED_OPTIONS = {
    "options": export_report,
    "report_options": build_report,
    "close_options": weekly_close_run,
}


class ConfigError(ValueError):
    """Raised when a job's options are missing or invalid."""


def get_option_types(job: Callable) -> dict[str, type]:
    """Return the type of each of a job's options by name, including forwarded options."""
    option_types = {}
    for name, parameter in inspect.signature(job).parameters.items():
        annotation = parameter.annotation
        if parameter.kind is parameter.VAR_KEYWORD:
            option_types |= get_option_types(FORWARDED_OPTIONS[name])
        elif parameter.kind is parameter.KEYWORD_ONLY:
            candidates = (
                get_args(annotation)
                if isinstance(annotation, UnionType)
                else [annotation]
            )
            option_types[name] = next(
                candidate for candidate in candidates if candidate is not NoneType
            )
    return option_types


def is_list_type(option_type: type) -> bool:
    """Return whether an option of this type accepts multiple values."""
    return get_origin(option_type) is Sequence


def convert_option(name: str, option_type: type, value):
    """Convert a string or parsed TOML value to the option's declared type."""
    try:
        if option_type is date:
            return (
                datetime.now(UTC).date()
                if value == "today"
                else date.fromisoformat(str(value))
            )
        if option_type is Database:
            return _database(value)
        if is_list_type(option_type):
            return [value] if isinstance(value, str) else [str(item) for item in value]
        if option_type is bool and not isinstance(value, bool):
            raise ValueError("expected true or false")
        return option_type(str(value)) if option_type is Decimal else option_type(value)
    except (ArithmeticError, TypeError, ValueError) as error:
        raise ConfigError(f"Invalid value for {name}: {error}") from None


def load_config(path: str | None) -> dict:
    """Load a TOML config file, or return an empty dict if `path` is None."""
    if path is None:
        return {}
    with open(path, "rb") as file:
        return tomllib.load(file)


def resolve_job_options(
    job_name: str, config: Mapping, overrides: Mapping
) -> tuple[Location, dict]:
    """Resolve the input location and options for a job.

    Top-level keys of `config` apply to every job that accepts the option. The TOML table named
    after the job takes precedence over them, and `overrides` takes precedence over both.
    """
    option_types = get_option_types(JOBS[job_name])
    job_config = config.get(job_name, {})
    known_options = {name for job in JOBS.values() for name in get_option_types(job)}
    unknown_keys = set(config) - {*known_options, *JOBS, *INPUT_KEYS, "spark"}
    unknown_keys |= set(job_config) - {*option_types, *INPUT_KEYS}
    if unknown_keys:
        raise ConfigError(
            f"Unknown option(s) in the configuration: {', '.join(sorted(unknown_keys))}"
        )

    values = {**config, **job_config, **overrides}
    options = {
        name: convert_option(name, option_types[name], values[name])
        for name in option_types
        if name in values
    }
    for layer in (overrides, job_config, config):
        for key, location_type in zip(INPUT_KEYS, (str, Namespace, Database)):
            if key in layer:
                return convert_option(key, location_type, layer[key]), options
    raise ConfigError("Name the input with --data, --namespace or a [database] table.")


def _database(settings: Mapping) -> Database:
    """Build a `Database`. If set, `password_env` names the environment variable with the password."""
    settings = dict(settings)
    if env_var := settings.pop("password_env", None):
        if env_var not in os.environ:
            raise ValueError(f"the environment variable {env_var} is not set")
        settings["password"] = os.environ[env_var]
    return Database(**settings)
