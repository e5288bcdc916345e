"""Reader for legacy text exports, which are unquoted and omit the notes field on paid rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.sources.delimited import DELIMITER

# Validation regex for each data type. Legacy exports wrote some integers as `3.0000`.
FIELD_PATTERNS = {
    "date": r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})\z",
    "bigint": r"\A([-+]?[0-9]+)(?:\.0+)?\z",
    "double": r"\A([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\z",
}


def read_archive(
    spark: SparkSession, folder: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read all files under `folder`, skip header lines and parse the rest with `parse_lines`."""
    raw_df = spark.read.text(folder, recursiveFileLookup=True)
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    return parse_lines(lines_df.filter(F.col("line") != DELIMITER.join(schema)), schema)


def parse_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each `line` into the typed columns of `schema`, adding a `fault` that is null if valid.

    Whitespace is not trimmed, quotes are treated as literal characters, and the last field is null
    if missing or empty.
    """
    split_df = lines_df.withColumn("_fields", F.split("line", DELIMITER))
    parsed_cols = {
        name: _parse_field(F.get("_fields", index), data_type)
        for index, (name, data_type) in enumerate(schema.items())
    }
    *_, last_name = schema
    parsed_cols[last_name] = F.nullif(parsed_cols[last_name], F.lit(""))
    parse_error = F.when(
        ~F.size("_fields").isin(len(schema) - 1, len(schema)), "field count"
    )
    for name, data_type in schema.items():
        if data_type in FIELD_PATTERNS:
            parse_error = parse_error.when(F.col(name).isNull(), f"invalid {name}")
    return (
        split_df.withColumns(parsed_cols)
        .withColumn("fault", parse_error)
        .drop("_fields")
    )


def _parse_field(field: Column, data_type: str) -> Column:
    if data_type not in FIELD_PATTERNS:
        return field
    return F.regexp_extract(field, FIELD_PATTERNS[data_type], 1).try_cast(data_type)
