"""Bucketed catalog layout of the input tables, for shuffle-free joins on the subscription id.

Each of the three tables with that key is stored in two parts. Non-skewed keys are bucketed the same
way in every table. Hot keys, which would each fill a bucket, are stored separately in unbucketed
files that any number of tasks can read. A view with the original table name unions both parts, so
any job can use the schema as input, while the matrix jobs read the parts directly.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.skew import null_safe_isin

SPLIT_TABLES = ("subscriptions", "payments", "signup_transactions")
BUCKETED, APART = "_bucketed", "_apart"


def has_bucketed_layout(spark: SparkSession, schema: str) -> bool:
    """Return whether the catalog schema contains a fully written bucketed layout."""
    required_tables = (
        name + suffix for suffix in (BUCKETED, "") for name in SPLIT_TABLES[:2]
    )
    return all(
        spark.catalog.tableExists(f"{schema}.{name}") for name in required_tables
    )


def write_buckets(rows: DataFrame, table: str, buckets: int, *sort_cols: str) -> None:
    """Overwrite `table` with one sorted file per bucket, bucketing by the first of `sort_cols`."""
    writer = (
        rows.repartition(buckets, sort_cols[0])
        .write.bucketBy(buckets, sort_cols[0])
        .sortBy(*sort_cols)
    )
    writer.saveAsTable(table, format="parquet", mode="overwrite")


def write_bucketed_layout(
    tables: dict[str, DataFrame], schema: str, buckets: int, hot: Collection
) -> None:
    """Overwrite the layout of `tables` in `schema`, storing `hot` and null keys separately in each.

    The views are dropped first and recreated last, so no job can read a mix of old and new parts.
    """
    spark = tables["payments"].sparkSession
    for name in tables:
        spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:view)", {"view": f"{schema}.{name}"})
    is_hot = null_safe_isin("request_id2", {*hot, None})
    for name, df in tables.items():
        write_buckets(
            df.filter(~is_hot), f"{schema}.{name}{BUCKETED}", buckets, "request_id2"
        )
        hot_df = df.filter(is_hot).hint("rebalance")
        hot_df.write.saveAsTable(
            f"{schema}.{name}{APART}", format="parquet", mode="overwrite"
        )
    for name in reversed(tables):
        selects = (
            f"SELECT * FROM {schema}.{name}{suffix}" for suffix in (BUCKETED, APART)
        )
        spark.sql(f"CREATE VIEW {schema}.{name} AS {' UNION ALL '.join(selects)}")
