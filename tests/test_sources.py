"""Tests for reading input tables and managing job output folders."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortloom.plans.matrices import weekly_matrix_by_channel, weekly_matrix_by_product
from cohortloom.sources.files import read_json_metadata, save_table, write_note
from cohortloom.sources.schemas import ID_COLUMNS, INPUT_SCHEMAS, SchemaError
from cohortloom.sources.tables import Namespace, Tables
from cohortloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from tests.extracts import at, write_extract
from tests.support import assert_frames_equal, collect_sorted_rows


def test_schema_error_names_missing_column(spark, tmp_path):
    tables = Tables(spark, write_extract(tmp_path, payments=[(1, 1, at("2015-01-05"))]))
    with pytest.raises(SchemaError, match="payments lacks the column.*status"):
        tables.scan("payments")


def test_optional_column_is_required_only_when_requested(spark, tmp_path):
    data = write_extract(tmp_path, payments=[(1, 1, at("2015-01-05"), 2)])
    assert Tables(spark, data).payments.count() == 1
    with pytest.raises(SchemaError, match="recorded_at"):
        Tables(spark, data, needs=["recorded_at"]).scan("payments")


def test_matrix_is_unchanged_by_string_ids_zoned_timestamps_and_column_case(
    spark, awkward, tmp_path
):
    def convert_column(name: str, data_type: str):
        if data_type == "timestamp_ntz":
            return F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp")
        return F.concat(F.lit("k"), name) if name in ID_COLUMNS else F.col(name)

    for table, schema in INPUT_SCHEMAS.items():
        columns = [
            convert_column(name, data_type).alias(name.upper())
            for name, data_type in schema.items()
        ]
        df = spark.read.parquet(f"{awkward}/{table}.parquet")
        df.select(F.lit(0).alias("other"), *columns).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert_frames_equal(
        *(weekly_matrix_by_channel(spark, data) for data in (str(tmp_path), awkward))
    )


def test_reads_tables_from_catalog_namespace(spark, awkward):
    spark.sql("CREATE SCHEMA billing")
    for table in ("subscriptions", "payments", "calendar_days"):
        spark.catalog.createTable(f"billing.{table}", f"{awkward}/{table}.parquet")
    catalog_matrix = weekly_matrix_by_product(spark, Namespace("billing"))
    assert_frames_equal(catalog_matrix, weekly_matrix_by_product(spark, awkward))


def test_query_resolves_input_tables_and_preserves_temp_views(spark, tmp_path):
    tables = Tables(
        spark, write_extract(tmp_path, entrances=[(1, 5), (22, 5), (33, 6)])
    )
    spark.range(9).createTempView("entrances")
    query = "SELECT id FROM Entrances WHERE id RLIKE '^[0-9]{2}$' AND trafficrateid = :deal;"
    assert collect_sorted_rows(tables.query(query, deal=5)) == [(22,)]
    assert spark.table("entrances").count() == 9 and spark.catalog.dropTempView(
        "entrances"
    )


def test_save_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "minutes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="minutes.txt"):
        save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "minutes.txt").read_text() == "keep"


def test_json_metadata_is_fully_overwritten(spark, tmp_path):
    path = f"{tmp_path}/deep/note.json"
    assert read_json_metadata(spark, path) == {}
    write_note(spark, path, {"batch": 1, "more": "é"})
    write_note(spark, path, {"batch": 2})
    assert read_json_metadata(spark, path) == {"batch": 2}


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_path, second_path = (
        resolve_output_folder(spark, None, "report") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
