"""XML exports: each file has a `data` root element with one `row` element per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.sources.files import safe_overwrite_writer
from cohortloom.sources.schemas import named

ROOT_TAG = "data"
ROW_TAG = "row"

# Characters that are illegal in XML 1.0 even when escaped, and their replacement.
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def write_xml(df: DataFrame, folder: str) -> None:
    """Overwrite the export in `folder`, writing one element per column and omitting nulls."""
    spark = df.sparkSession
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    sanitized_df = df.withColumns(
        {
            name: F.regexp_replace(
                named(name), FORBIDDEN_CHARACTERS, REPLACEMENT_CHARACTER
            )
            for name in string_columns
        }
    )
    safe_overwrite_writer(sanitized_df, folder).xml(
        folder, rootTag=ROOT_TAG, rowTag=ROW_TAG
    )
    if read_xml(spark, folder, df.schema).isEmpty():
        # Spark writes a zero-byte file for an empty DataFrame, which XML parsers reject.
        empty_root_df = spark.range(1, numPartitions=1).select(F.lit(f"<{ROOT_TAG}/>"))
        safe_overwrite_writer(empty_root_df, folder).text(folder)


def read_xml(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export with the given schema, preserving whitespace in string values."""
    reader = spark.read.schema(schema).options(
        ignoreSurroundingSpaces=False, mode="FAILFAST"
    )
    return reader.xml(folder, rowTag=ROW_TAG)
