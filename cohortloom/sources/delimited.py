"""Delimited text (CSV) exports that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.sources.files import list_folder, safe_overwrite_writer
from cohortloom.sources.loads import publish_files
from cohortloom.sources.schemas import SchemaError

DELIMITER = ";"


def write_delimited(df: DataFrame, folder: str, delimiter: str = DELIMITER) -> None:
    """Overwrite the export in `folder`. Reading its files in name order preserves the row order.

    Every file has a header. Nulls are written as empty fields and empty strings as `""`.
    """
    safe_overwrite_writer(df, folder).options(**_csv_options(delimiter)).csv(folder)


def append_delimited(
    df: DataFrame, folder: str, delimiter: str = DELIMITER, load_id: str | None = None
) -> None:
    """Append `df` to an export as new files, leaving existing files untouched.

    The new files also have a header. Readers skip the first line of every file, so headers are
    never read as data or vice versa. With a `load_id` the append is idempotent and can safely be
    retried after an interruption.
    """
    existing_files = [
        name
        for name in list_folder(df.sparkSession, folder)
        if name.startswith("part-")
    ]
    if existing_files:
        reader = df.sparkSession.read.options(**_csv_options(delimiter))
        header = reader.csv(f"{folder}/{min(existing_files)}").columns
        if header != df.columns:
            raise SchemaError(
                f"The export in {folder} has other columns or another delimiter."
            )
    writer = df.write.mode("append").options(**_csv_options(delimiter))
    if load_id is None:
        writer.csv(folder)
    else:
        publish_files(df.sparkSession, folder, load_id, writer.csv)


def read_delimited(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Read an export with the given schema, failing on a header mismatch or malformed record."""
    reader = spark.read.schema(schema).options(
        **_csv_options(delimiter),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Empty fields are always null. A sentinel that matches no value keeps `""` an empty string.
        nullValue=uuid4().hex,
    )
    return reader.csv(folder)


def _csv_options(delimiter: str) -> dict[str, str | bool]:
    return {
        "sep": delimiter,
        "lineSep": "\n",
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
