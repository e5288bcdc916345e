"""Idempotent loads: results are delivered exactly once per load ID, even across job restarts.

Each output folder stores its load metadata in `_loads/<id>`, which Spark's readers ignore. There
must be only one writer per load ID at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.sources.files import move_data_files, read_json_metadata, write_note

BOOKS = "_loads"
MOST_ID_LENGTH = 100


def validate_load_id(load_id: str) -> str:
    """Return `load_id` if it is safe as a folder name and unescaped in SQL; otherwise raise."""
    if (
        not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", load_id)
        or len(load_id) > MOST_ID_LENGTH
    ):
        raise ValueError(
            f"A load id is a short word of letters, digits and ._-, not {load_id!r}."
        )
    return load_id


def get_or_compute_load(
    spark: SparkSession,
    folder: str,
    load_id: str,
    request: object,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Return the load's result from `folder`, calling `compute` and saving it if there is none yet.

    `request` holds everything other than the input data that determines the result. Reusing a load
    ID with a different request raises `ValueError`.
    """
    metadata_path = _load_metadata_path(folder, load_id)
    metadata = read_json_metadata(spark, f"{metadata_path}/answer.json")
    if not metadata:
        result_df = compute()
        table = f"answer-{uuid4().hex}"
        result_df.write.parquet(f"{metadata_path}/{table}")
        metadata = {
            "request": _hash_request(request),
            "table": table,
            "schema": result_df.schema.jsonValue(),
        }
        write_note(spark, f"{metadata_path}/answer.json", metadata)
    if metadata["request"] != _hash_request(request):
        raise ValueError(
            f"The load {load_id} was begun with another query, date or option."
        )
    reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
    return reader.parquet(f"{metadata_path}/{metadata['table']}")


def is_published(spark: SparkSession, folder: str, load_id: str) -> bool:
    """Return whether all files of a load have been published to `folder`."""
    return "published" in read_json_metadata(
        spark, f"{_load_metadata_path(folder, load_id)}/files.json"
    )


def publish_files(
    spark: SparkSession, folder: str, load_id: str, write: Callable[[str], None]
) -> None:
    """Call `write` with a new staging folder and publish its files to `folder` exactly once.

    Files are moved only after the write completes and is recorded in the load metadata. A retry
    before that point starts over in a new staging folder; a later retry moves the remaining files.
    """
    metadata_path = _load_metadata_path(folder, load_id)
    metadata = read_json_metadata(spark, f"{metadata_path}/files.json")
    if not metadata:
        metadata = {"staged": f"files-{uuid4().hex}"}
        write(f"{metadata_path}/{metadata['staged']}")
        write_note(spark, f"{metadata_path}/files.json", metadata)
    if "staged" in metadata:
        move_data_files(spark, f"{metadata_path}/{metadata['staged']}", folder)
        write_note(spark, f"{metadata_path}/files.json", {"published": True})


@contextmanager
def resumed_load(spark: SparkSession, folder: str, request: object) -> Iterator[str]:
    """Yield the ID of the last interrupted load in `folder` if `request` matches, else a new ID."""
    metadata_file = f"{folder}/{BOOKS}/_unfinished.json"
    metadata = read_json_metadata(spark, metadata_file)
    if metadata.get("request") != _hash_request(request):
        metadata = {"request": _hash_request(request), "load_id": uuid4().hex}
        write_note(spark, metadata_file, metadata)
    yield metadata["load_id"]
    write_note(spark, metadata_file, {})


def _load_metadata_path(folder: str, load_id: str) -> str:
    return f"{folder}/{BOOKS}/{validate_load_id(load_id)}"


def _hash_request(request: object) -> str:
    return sha256(json.dumps(request, sort_keys=True, default=str).encode()).hexdigest()
