import pytest
from pyspark.sql import functions as F

from cohortloom.llm import frames
from cohortloom.llm.frames import (
    document_key,
    join_lookup,
    with_prefix_sum,
    filter_by_document_keys,
)
from tests.llm.support import listed

NUM_ROWS = 24_000


@pytest.fixture
def lopsided(spark, configure, monkeypatch):
    """A skewed DataFrame where half the rows are null-ID duplicates, with broadcasting disabled."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    doc_id = F.when(F.col("id") % 2 == 1, F.col("id")).alias("doc_id")
    extra_col = F.create_map(F.lit(1), F.lit(2)).alias("salt")
    return spark.range(NUM_ROWS, numPartitions=24).select(
        doc_id, F.lit("text").alias("text"), extra_col
    )


def test_shuffle_lookup_join_spreads_hot_key_across_partitions(lopsided):
    left_key = F.col("doc_id")
    right_key = F.col("other")
    lookup = lopsided.select(left_key.alias("other")).distinct()
    joined = join_lookup(
        lopsided, lookup, left_key.eqNullSafe(right_key), (left_key, right_key)
    )
    assert joined.columns == [*lopsided.columns, "other"]
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 4


@pytest.mark.parametrize(
    ("how", "nulls", "others"), [("left_semi", 12_000, 5), ("left_anti", 0, 11_995)]
)
def test_key_filter_matches_each_duplicate_of_hot_key_once(
    lopsided, how, nulls, others
):
    keys = lopsided.filter("doc_id IS NULL OR doc_id < 10").select(
        document_key().alias("key")
    )
    filtered = filter_by_document_keys(lopsided, keys.distinct(), how)
    assert filtered.dtypes == lopsided.dtypes
    assert listed(filtered.agg(F.count_if(F.isnull("doc_id")), F.count("doc_id"))) == [
        (nulls, others)
    ]


def test_prefix_sum_spreads_tied_rows_across_partitions(lopsided):
    summed = with_prefix_sum(lopsided.select("text"), F.lit(1), ["text"])
    result = summed.select("before", F.spark_partition_id().alias("task")).toPandas()
    assert sorted(result.before) == list(range(NUM_ROWS)) and result.task.nunique() > 2
