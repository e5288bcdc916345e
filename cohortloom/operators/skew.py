"""Skew-aware joins and deduplication for data in which a few hot keys hold many of the rows."""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.sources.workspace import materialize

# Upper limits for broadcast hints: table size in bytes, and number of distinct keys.
BROADCAST_BYTES = 10 * 1024 * 1024
BROADCAST_KEYS = 1_000_000

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7

# A key is hot if it has at least HOT_ROWS rows. Only the most frequent keys are salted: any other
# key holds less than 1/MOST_HOT_KEYS of the rows and is processed normally.
HOT_ROWS = 2_000
MOST_HOT_KEYS = 1_000

# Number of hot-key splits per shuffle partition, so that hash partitioning spreads them evenly.
PIECES_PER_PARTITION = 4
MOST_PIECES = 20_000

# Target rows per task, limited because deduplicating, counting and joining in one task holds each
# row in memory several times.
TASK_ROWS = 500_000

SALT = "_salt"


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to `rows` if its estimated size is at most `max_bytes`.

    Otherwise Spark plans a shuffle join, which AQE can revise once the actual size is known.
    """
    return F.broadcast(rows) if _estimate_size_bytes(rows) <= max_bytes else rows


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` exceeds Spark's auto-broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(rows) > sql_conf.autoBroadcastJoinThreshold()


def estimate_partition_count(*tables: DataFrame) -> int | None:
    """Estimate a partition count for `tables`: about `TASK_ROWS` rows each, at least one per core.

    Returns None if the data fits in one task. This counts rows, so pass the tables before any join
    to let Spark read the counts from the Parquet footers.
    """
    total_rows = sum(
        table.count() for table in tables if exceeds_broadcast_threshold(table)
    )
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return (
        max(ceil(total_rows / TASK_ROWS), num_cores) if total_rows > TASK_ROWS else None
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict:
    """Return the hot values of `key`, mapped to row counts estimated from a sample.

    Null can be a hot key. Hot keys only affect partitioning, never query results.
    """
    return find_hot_keys_in_sample(sample_for_hot_keys(rows.select(key)), key)


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    """Sample `rows` for use with `find_hot_keys_in_sample`."""
    return rows.sample(SAMPLE_FRACTION, seed=SAMPLE_SEED)


def find_hot_keys_in_sample(sample_df: DataFrame, *key: str) -> dict:
    """Estimate hot keys and their full row counts from a sample. Composite keys are tuples."""
    hot_keys_df = (
        sample_df.groupBy(*key)
        .count()
        .filter(F.col("count") >= HOT_ROWS * SAMPLE_FRACTION)
    )
    top_keys = hot_keys_df.orderBy(F.desc("count")).limit(MOST_HOT_KEYS).collect()
    return {
        row[:-1] if key[1:] else row[0]: row[-1] / SAMPLE_FRACTION for row in top_keys
    }


def null_safe_isin(key: str, values: Collection) -> Column:
    """Return whether `key` is in `values`, which may include None. The result is never null."""
    is_in_values = F.col(key).isin([value for value in values if value is not None])
    if None in values:
        return F.col(key).isNull() | is_in_values
    return F.col(key).isNotNull() & is_in_values


def min_hot_key_splits(rows: DataFrame) -> int:
    """Return the minimum total number of splits across all hot keys."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(partitions * PIECES_PER_PARTITION, MOST_PIECES)


def deduplicate_by_key(
    rows: DataFrame,
    by: Sequence[str],
    *aggregates: Column,
    partitions: int | None = None,
    hot: Collection = (),
) -> DataFrame:
    """Return one row per distinct `by` key. Any `aggregates` must be safe to re-aggregate.

    With `partitions`, rows are repartitioned by the first column of `by`, so a join on that column
    needs no further shuffle. If that column has `hot` values, their rows are first deduplicated per
    input partition, and the data is then repartitioned by all of `by`. This avoids skew whether or
    not the hot rows are duplicates.
    """

    def deduplicate(df: DataFrame, *group_cols: str) -> DataFrame:
        if aggregates:
            return df.groupBy(*group_cols).agg(*aggregates)
        return df.select(*group_cols).distinct()

    if not partitions:
        return deduplicate(rows, *by)
    if not hot:
        return deduplicate(rows.repartition(partitions, by[0]), *by)
    salted_df = rows.withColumn(
        SALT, F.when(null_safe_isin(by[0], hot), F.spark_partition_id())
    )
    partial_df = deduplicate(salted_df.repartition(partitions, *by, SALT), *by, SALT)
    return deduplicate(partial_df.repartition(partitions, *by), *by)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Mapping | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join on `key`, salting hot keys to spread their `facts` rows over many tasks.

    Each hot key gets salts in proportion to its row count. Only the `lookup` rows of hot keys are
    replicated, once per salt. A fact's salt is a hash of its values and input partition ID, so
    duplicate rows are spread too and task retries are deterministic. `how` must be inner, left,
    left_semi or left_anti. Pass `hot` when `find_hot_keys` is cheaper to run upstream. `partitions`
    defaults to the session's shuffle partition count.
    """
    hot = find_hot_keys(facts, key) if hot is None else hot
    join_keys = [key]
    if hot:
        num_salts = _salt_count(key, hot, min_hot_key_splits(facts))
        salt = F.pmod(F.hash(*facts.columns, F.spark_partition_id()), num_salts)
        facts = facts.withColumn(SALT, salt)
        lookup = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        join_keys.append(SALT)
    if partitions:
        facts, lookup = (
            df.repartition(partitions, *join_keys) for df in (facts, lookup)
        )
    joined_df = facts.join(lookup, join_keys, how)
    return joined_df.drop(SALT) if hot else joined_df


def add_grid_salt(
    left: DataFrame, right: DataFrame, key: str, left_hot: Mapping, right_hot: Mapping
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` join column to both sides of a join on `key`; either side may have hot keys.

    The salts for a key form a grid. Each left row is replicated across one grid row and each right
    row across one grid column, so every pair matches exactly once. Salts depend only on a row's
    values, so duplicates stay colocated.
    """
    min_splits = min_hot_key_splits(left)
    height, width = (_salt_count(key, hot, min_splits) for hot in (left_hot, right_hot))

    def hash_bucket(rows: DataFrame, count: Column) -> Column:
        return F.when(count > 1, F.pmod(F.hash(*rows.columns), count)).otherwise(0)

    def explode_salts(
        start: Column, count: Column, step: Column, hot: Mapping
    ) -> Column:
        return (
            F.explode(F.sequence(start, start + (count - 1) * step, step))
            if hot
            else start
        )

    return (
        left.withColumn(
            SALT,
            explode_salts(
                hash_bucket(left, height) * width, width, F.lit(1), right_hot
            ),
        ),
        right.withColumn(
            SALT, explode_salts(hash_bucket(right, width), height, width, left_hot)
        ),
    )


def partition_for_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot: Mapping,
    right_hot: Mapping,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys: `key`, plus `SALT` if any key is hot.

    `right` is repartitioned by the join keys. Duplicate rows share those keys, so deduplication,
    aggregation and the join all reuse one exchange. Spark preserves an explicit `partitions` count.
    Without one, AQE coalesces the shuffle partitions by compressed size, which is only a small
    fraction of their in-memory size.
    """
    join_keys = [key]
    if left_hot or right_hot:
        left, right = add_grid_salt(left, right, key, left_hot, right_hot)
        join_keys.append(SALT)
    partitioned_right = (
        right.repartition(partitions, *join_keys)
        if partitions
        else right.repartition(*join_keys)
    )
    return left, partitioned_right, join_keys


def semi_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the `facts` rows whose `key` appears in `lookup`.

    The distinct keys are counted first. If there are few enough, they are broadcast so that `facts`
    is filtered without a shuffle.
    """
    keys_df = materialize(lookup.select(key).distinct())
    if keys_df.count() <= BROADCAST_KEYS:
        return facts.join(F.broadcast(keys_df), key, "left_semi")
    return salted_join(facts, keys_df, key, "left_semi")


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _salt_count(key: str, hot: Mapping, min_splits: int) -> Column:
    if not hot:
        return F.lit(1)
    # Keep each split to a fraction of TASK_ROWS, even if the session has few shuffle partitions.
    total_hot_rows = sum(hot.values())
    required_splits = ceil(total_hot_rows * PIECES_PER_PARTITION / TASK_ROWS)
    rows_per_split = total_hot_rows / min(max(min_splits, required_splits), MOST_PIECES)
    salt_counts = {
        value: ceil(row_count / rows_per_split) for value, row_count in hot.items()
    }
    num_salts = F.when(F.col(key).isNull(), salt_counts.pop(None, 1))
    if salt_counts:
        salt_count_map = F.create_map(
            *map(F.lit, chain.from_iterable(salt_counts.items()))
        )
        num_salts = num_salts.when(
            null_safe_isin(key, salt_counts), F.try_element_at(salt_count_map, key)
        )
    return num_salts.otherwise(1)
