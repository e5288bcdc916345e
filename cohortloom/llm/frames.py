"""DataFrame helpers shared across operators: inputs, scratch tables, joins and prefix sums."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.llm.columns import text_or_empty, unique_column_name
from cohortloom.operators.skew import find_hot_keys, min_hot_key_splits
from cohortloom.sources.workspace import materialize, resolve_output_folder

# Maximum row count for a broadcast. Assumes narrow rows, under NARROW_BYTES each.
BROADCAST_ROWS = 500_000
NARROW_BYTES = 100

# Parquet writers and readers buffer a whole row group in memory.
ROW_GROUP_BYTES = 16 << 20

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def scratch_tables(
    spark: SparkSession, compression: str = "snappy"
) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a temporary Parquet table.

    Tables are written to a new subfolder of the shared folder, so they survive executor loss.
    Unlike checkpoints, they support column pruning. They are deleted on exit, so any result used
    after the block must be materialized separately.
    """
    folder = resolve_output_folder(spark, None, "scratch")
    table_ids = count()

    def materialize_to_parquet(rows: DataFrame) -> DataFrame:
        table_path = f"{folder}/{next(table_ids)}"
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(table_path, compression=compression)
        return spark.read.schema(rows.schema).parquet(table_path)

    try:
        yield materialize_to_parquet
    finally:
        scratch_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        scratch_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files as soon as it finishes, within the block.

    Peak shuffle disk usage for a chain of materialized steps is then that of the largest step
    rather than the sum of all steps.
    """
    previous_value = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_value)


def with_join_hint(rows: DataFrame, size: float | None = None) -> DataFrame:
    """Hint that narrow, materialized `rows` are the build side of a join with full document texts.

    Uses a broadcast join if the row count `size` is at most BROADCAST_ROWS. Otherwise uses a
    shuffle hash join, which avoids sorting the texts.
    """
    size = rows.count() if size is None else size
    return F.broadcast(rows) if size <= BROADCAST_ROWS else rows.hint("shuffle_hash")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Column,
    skew_keys: tuple[Column, Column],
    how: str = "inner",
    size: float | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df` using `with_join_hint`, salting hot keys if the join shuffles.

    `skew_keys` holds one expression on `rows` and one on `lookup_df` that are equal whenever `on`
    is true. Rows with a hot key are salted by source partition ID, and the matching lookup rows are
    replicated for each salt. Pass an infinite `size` for wide lookup rows to prevent a broadcast.
    """
    size = lookup_df.count() if size is None else size
    left_hash, right_hash = (F.xxhash64(key) for key in skew_keys)
    hot_keys = (
        list(find_hot_keys(rows.select(left_hash.alias("hash")), "hash"))
        if size > BROADCAST_ROWS
        else []
    )
    if not hot_keys:
        return rows.join(with_join_hint(lookup_df, size), on, how)

    def num_salts(key_hash: Column) -> Column:
        return F.when(key_hash.isin(hot_keys), min_hot_key_splits(rows)).otherwise(1)

    salt_col = unique_column_name(rows, "salt")
    lookup_salt_col = unique_column_name(rows, "entry_salt")
    salted_df = rows.withColumn(salt_col, F.spark_partition_id() % num_salts(left_hash))
    replicated_df = lookup_df.withColumn(
        lookup_salt_col, F.explode(F.sequence(F.lit(0), num_salts(right_hash) - 1))
    )
    condition = on & (F.col(salt_col) == F.col(lookup_salt_col))
    return salted_df.join(with_join_hint(replicated_df, size), condition, how).drop(
        salt_col, lookup_salt_col
    )


def document_key() -> Column:
    """Return the join key for per-document results. A text hash disambiguates duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("digest"))


def filter_by_document_keys(
    docs: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the `docs` whose `document_key` is in the `key` column of the materialized `keys`.

    With `how="left_anti"`, return those whose key is absent instead.
    """
    name = unique_column_name(docs, "key")
    doc_key, lookup_key = document_key(), F.col(name)
    skew_keys = doc_key.doc_id, lookup_key.doc_id
    return join_lookup(
        docs, keys.select("key").toDF(name), doc_key == lookup_key, skew_keys, how
    )


def with_prefix_sum(
    rows: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per `by` group, sorted by `order_by`.

    Rows are range-partitioned evenly, so large groups and long runs of ties span multiple tasks.
    Each partition is summed locally, then offset by the group's total in earlier partitions.
    Only the first group in a partition can start in an earlier one, so at most one offset per
    shuffle partition is broadcast.
    """
    with_origin_df = rows.withColumn("_origin", F.spark_partition_id())
    partitioned_df = with_origin_df.repartitionByRange(*by, *order_by, "_origin").drop(
        "_origin"
    )
    partitioned_df = partitioned_df.withColumn("_range", F.spark_partition_id())
    # Materialize because range boundaries are sampled and could change on recomputation.
    partitioned_df = materialize(partitioned_df).withColumn(
        "_piece", F.struct("_range", *by)
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)

    totals_df = partitioned_df.groupBy("_piece", "_range", *by).agg(
        F.sum(value).alias("_total")
    )
    offset = F.sum("_total").over(preceding_window.partitionBy(*by).orderBy("_range"))
    offsets_df = totals_df.select("_piece", offset.alias("_shift")).filter(
        F.col("_shift").isNotNull()
    )

    local_sum = F.sum(value).over(
        preceding_window.partitionBy("_piece").orderBy(*order_by)
    )
    prefix_sum = F.coalesce(local_sum, F.lit(0)) + F.coalesce("_shift", F.lit(0))
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_piece", "left")
    return joined_df.select(*rows.columns, prefix_sum.alias("before"))
