"""Date-partitioned Parquet tables that jobs update incrementally across runs."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.operators.skew import null_safe_isin
from cohortloom.sources.files import (
    list_folder,
    read_json_metadata,
    read_table,
    safe_overwrite_writer,
    write_note,
)
from cohortloom.sources.workspace import cached

_NOTE = "_commit/note.json"

# Spark's partition value for rows with a null date.
UNDATED = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_dates(rows: DataFrame, column: str) -> set[date]:
    """Collect the distinct non-null dates in `column`: at most one per day, at any row count."""
    return {value for (value,) in rows.select(column).dropna().distinct().collect()}


class PartitionedTable:
    """A plain Parquet table, partitioned by one date column and updated by partition overwrite.

    Overwriting partitions is not atomic, and a change derived from the table itself must be applied
    exactly once. `commit` therefore stages the new rows, records the pending commit in a metadata
    file, and only then overwrites the partitions. Opening the table completes any interrupted
    commit. There must be only one writer at a time.

    Files are sorted by the first column, so that filters on it can skip most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: str,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._staged = f"{folder}/_commit/rows"
        self._note = f"{folder}/{_NOTE}"
        self._check_layout()
        metadata = read_json_metadata(spark, self._note)
        if metadata.get("publishing"):
            self._publish(metadata)

    @staticmethod
    def is_kept_in(spark: SparkSession, folder: str) -> bool:
        """Return whether `folder` contains a `PartitionedTable`."""
        return bool(read_json_metadata(spark, f"{folder}/{_NOTE}"))

    @property
    def progress(self) -> dict | None:
        """The input checkpoint recorded by the last commit, or None before the first commit."""
        return read_json_metadata(self.spark, self._note).get("progress")

    def partitions(self) -> set[date]:
        """Return the dates that have a partition folder."""
        return {
            date.fromisoformat(value) for value in self._folder_values() - {UNDATED}
        }

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = read_table(self.spark, self.folder, self.schema)
        if partitions is None:
            return df
        return df.filter(null_safe_isin(self.partition_by, partitions))

    def partitions_of(self, rows: DataFrame) -> set[date]:
        """Return the distinct partition dates in `rows`."""
        return collect_distinct_dates(rows, self.partition_by)

    def commit(
        self, rows: DataFrame, progress: dict, replacing: Collection[date] = ()
    ) -> None:
        """Overwrite the partitions present in `rows` and record `progress` in the same commit.

        Partitions in `replacing` that receive no rows are truncated; all others are untouched.
        `rows` may be derived from the table itself. None in `replacing` means the null partition.
        """
        safe_overwrite_writer(rows.select(*self.schema.names), self._staged).parquet(
            self._staged
        )
        replaced_partitions = sorted(
            self._folder_values() & {str(day or UNDATED) for day in replacing}
        )
        metadata = {
            "publishing": True,
            "replacing": replaced_partitions,
            "progress": progress,
        }
        write_note(self.spark, self._note, metadata)
        self._publish(metadata)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        progress: dict,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` by `key` and delete the rows whose key is in `withdrawn`.

        A key must always map to the same partition. Only affected partitions are rewritten.
        """
        if not self.partitions():
            self.commit(rows, progress)
            return
        key_and_partition_columns = list(dict.fromkeys([*key, self.partition_by]))
        with cached(rows):
            changed_keys_df = rows.select(*key_and_partition_columns)
            if withdrawn is not None:
                changed_keys_df = changed_keys_df.unionByName(
                    withdrawn.select(*key_and_partition_columns)
                )
            affected_partitions = self.partitions_of(changed_keys_df)
            unchanged_df = self.read(affected_partitions).join(
                changed_keys_df, list(key), "left_anti"
            )
            self.commit(
                unchanged_df.unionByName(rows), progress, replacing=affected_partitions
            )

    def _publish(self, metadata: dict) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        rebalanced_df = staged_df.hint("rebalance", self.partition_by)
        sorted_df = rebalanced_df.sortWithinPartitions(
            self.partition_by, self.schema.names[0]
        )
        writer = sorted_df.write.partitionBy(self.partition_by)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.folder
        )
        written_partitions = (
            staged_df.select(self.partition_by).distinct().collect()
            if metadata["replacing"]
            else []
        )
        partitions_to_truncate = set(metadata["replacing"]) - {
            str(day or UNDATED) for (day,) in written_partitions
        }
        for day in partitions_to_truncate:
            partition_path = f"{self.folder}/{self.partition_by}={day}"
            safe_overwrite_writer(
                staged_df.drop(self.partition_by).limit(0), partition_path
            ).parquet(partition_path)
        write_note(self.spark, self._note, {"progress": metadata["progress"]})

    def _folder_values(self) -> set[str]:
        prefix = f"{self.partition_by}="
        names = list_folder(self.spark, self.folder)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _check_layout(self) -> None:
        for name in list_folder(self.spark, self.folder):
            if not name.startswith((f"{self.partition_by}=", "_", ".")):
                raise ValueError(
                    f"{self.folder} is not a table partitioned by {self.partition_by}: "
                    f"it holds {name}"
                )
