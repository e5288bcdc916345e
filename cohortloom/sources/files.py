"""Helpers for folders, JSON metadata and plain Parquet tables on any Spark-supported filesystem."""

import json
import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Matches Spark writer output: part files, partition folders and hidden metadata files.
SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\.spark-staging-.*|\..*\.crc")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in `folder`, non-recursively. Returns [] if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def read_json_metadata(spark: SparkSession, file_path: str) -> dict:
    """Read a small JSON file. Returns an empty dict if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    if not fs.exists(path):
        return {}
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_note(spark: SparkSession, file_path: str, content: dict) -> None:
    """Write a small JSON file atomically, so an interruption never leaves partial content."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{file_path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, temp_path, hadoop.Path(file_path), rename_options)


def move_data_files(spark: SparkSession, staging_folder: str, folder: str) -> None:
    """Move the data files under `staging_folder` into `folder`, preserving relative paths."""
    fs, root = _get_filesystem_and_path(spark, staging_folder)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith((".", "_")) and "=" not in name:
            continue
        if status.isDirectory():
            move_data_files(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
            continue
        destination = _get_filesystem_and_path(spark, f"{folder}/{name}")[1]
        fs.mkdirs(destination.getParent())
        # Object stores rename by copying, so an interruption can leave a complete file at both paths.
        if not (fs.exists(destination) or fs.rename(status.getPath(), destination)):
            raise OSError(f"Could not move {name} into {folder}")


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output in `folder`.

    Spark's overwrite mode deletes everything in the target folder, so this raises
    `FileExistsError` if the folder contains anything other than Spark output.
    """
    names = list_folder(df.sparkSession, folder)
    unexpected_names = [
        name for name in names if not SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {min(unexpected_names)}"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` with `df` and return it as read back from storage."""
    safe_overwrite_writer(df, folder).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the Parquet table in `folder` with `schema`. The result is empty if there is no table."""
    if not list_folder(spark, folder):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
