"""Expected schemas of the input tables, with helpers to validate and cast data against them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUT_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "subscriptions": {
        "request_id2": "bigint",
        "product": "string",
        "substartdate": "timestamp_ntz",
        "status": "int",
        "recorded_at": "timestamp_ntz",
    },
    "payments": {
        "id": "bigint",
        "request_id2": "bigint",
        "payment_date": "timestamp_ntz",
        "status": "int",
        "recorded_at": "timestamp_ntz",
    },
    "signup_transactions": {
        "request_id2": "bigint",
        "vid": "bigint",
        "source": "string",
    },
    "entrances": {"id": "bigint", "trafficrateid": "bigint"},
    "traffic_rates": {
        "id": "bigint",
        "source": "string",
        "affiliate": "int",
        "payout": "decimal(8,2)",
    },
    "calendar_days": {"cal_date": "date", "year_week_start": "date"},
    "stored_cohort_sizes": {
        "product": "string",
        "cohort": "date",
        "source": "string",
        "subscribers": "bigint",
    },
}

# The event-time column of each fact table.
EVENT_TIME_COLUMNS = {"subscriptions": "substartdate", "payments": "payment_date"}

# A fact table may be partitioned by event week (its Monday) or by event day.
EVENT_WEEK, EVENT_DAY = "event_week", "event_day"

# The arrival-time column of the fact tables, and the daily partition column derived from it.
ARRIVAL_TIME = "recorded_at"
ARRIVAL_DAY = "arrival_day"

# Only the late-data and payback jobs need these columns; the reports run without them.
OPTIONAL_COLUMNS = frozenset({"recorded_at", "payout"})

# IDs are only compared and counted, so IDs stored as strings are not cast.
ID_COLUMNS = frozenset({"id", "request_id2", "vid", "trafficrateid"})


class SchemaError(ValueError):
    """Raised when a table or query result is missing a required column."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def named(name: str) -> Column:
    """Return the column `name`, quoted so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `SchemaError` naming `source_name` if a `required` column is missing, ignoring case."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise SchemaError(f"{source_name} lacks the column(s): {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source_name: str
) -> DataFrame:
    """Select exactly the columns in `schema`, with its names and types.

    Passing the schema to a Parquet reader would fill a missing column with nulls and silently
    produce an empty report, so the source columns are validated first and then cast.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    require_columns(source_types, schema, source_name)
    return df.select(
        *(
            _cast_column(name, source_types[name.lower()], dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def converted(df: DataFrame, name: str, target_type: str) -> Column:
    """Return the column `name` of `df`, cast to `target_type`."""
    require_columns(df.columns, [name], "The table")
    return _cast_column(name, df.select(name).dtypes[0][1], target_type)


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == target_type or (source_type == "string" and name in ID_COLUMNS):
        return F.col(name)
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        epoch = F.lit("1970-01-01").cast(target_type)
        return F.timestamp_add("MICROSECOND", F.unix_micros(name), epoch)
    return F.col(name).cast(target_type)
