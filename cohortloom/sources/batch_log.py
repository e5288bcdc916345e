"""Append-only tables written in numbered batches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.sources.files import (
    list_folder,
    move_data_files,
    empty_dataframe,
    read_json_metadata,
    read_table,
    safe_overwrite_writer,
    write_note,
)
from cohortloom.sources.partitioned import UNDATED

# Compact a date partition once its batch count exceeds both this limit and the file count of its
# last compaction. The amortized cost is about one rewritten file per date that a batch appends to.
MOST_BATCHES = 16


class BatchLog:
    """A Parquet table partitioned by date and `batch`, so a replayed batch overwrites itself.

    Files are sorted by subscription id, so selective lookups can skip most pages. Only the latest
    batch may be replayed, and concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self._incoming = f"{folder}/_incoming/rows"
        self._staged = f"{folder}/_merging/rows"
        self._note = f"{folder}/_merging/note.json"
        if pending_compaction := read_json_metadata(spark, self._note):
            self._replace_batches(**pending_compaction)

    def write(self, number: int, rows: DataFrame, keep_undated: bool = True) -> None:
        """Write `rows` as batch `number` in a single pass.

        Rows are first written to a staging folder, whose partitions identify the affected dates, and
        then moved in. If `keep_undated` is false, rows with a null date stay staged; see `left_out`.
        """
        rebalanced_df = rows.select(*self.schema.names).hint(
            "rebalance", self.partition_by
        )
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition_by, "request_id2")
        writer = safe_overwrite_writer(sorted_df, self._incoming).partitionBy(
            self.partition_by
        )
        writer.parquet(self._incoming)
        days = self._folder_values(self._incoming)
        for day in (days & self._folder_values(self.folder)) - {UNDATED}:
            self._compact(date.fromisoformat(day), number - 1)
        for day in days if keep_undated else days - {UNDATED}:
            self._move_in(day, number)

    def left_out(self) -> DataFrame:
        """Return the null-date rows excluded by the latest `write`. The next write replaces them."""
        undated_path = f"{self._incoming}/{self.partition_by}={UNDATED}"
        return read_table(self.spark, undated_path, self.schema)

    def read(
        self, days: Collection[date] | None = None, through: int | None = None
    ) -> DataFrame:
        """Read all batches, or those up to and including `through`, pruning partitions to `days`."""
        stored_days = self._dates()
        selected_days = stored_days if days is None else stored_days & set(days)
        if not selected_days:
            return empty_dataframe(self.spark, self.schema)
        paths = (
            [self.folder]
            if selected_days == stored_days
            else map(self._folder_of, selected_days)
        )
        reader = self.spark.read.schema(f"{self.schema.toDDL()}, batch int")
        df = reader.option("basePath", self.folder).parquet(*paths)
        if through is not None:
            df = df.filter(F.col("batch") <= through)
        return df.select(*self.schema.names)

    def _dates(self) -> set[date]:
        return set(map(date.fromisoformat, self._folder_values(self.folder)))

    def _folder_values(self, folder: str) -> set[str]:
        prefix = f"{self.partition_by}="
        names = list_folder(self.spark, folder)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _folder_of(self, day: date | str) -> str:
        return f"{self.folder}/{self.partition_by}={day}"

    def _move_in(self, day: str, number: int) -> None:
        """Move a date's staged files into the table, replacing any from an interrupted attempt."""
        batch_path = f"{self._folder_of(day)}/batch={number}"
        if list_folder(self.spark, batch_path):
            truncate_writer = safe_overwrite_writer(
                empty_dataframe(self.spark, self.schema), batch_path
            )
            truncate_writer.partitionBy(self.partition_by).parquet(batch_path)
        move_data_files(
            self.spark, f"{self._incoming}/{self.partition_by}={day}", batch_path
        )

    def _compact(self, day: date, number: int) -> None:
        """Compact a date's batches through `number` if it has too many.

        An interrupted compaction is completed the next time the log is opened.
        """
        names = list_folder(self.spark, self._folder_of(day))
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        if len(batch_ids) <= MOST_BATCHES:
            return
        oldest_batch_path = f"{self._folder_of(day)}/batch={min(batch_ids)}"
        if len(batch_ids) > len(list_folder(self.spark, oldest_batch_path)):
            df = self.read([day], number).drop(self.partition_by)
            safe_overwrite_writer(df, self._staged).parquet(self._staged)
            pending_compaction = {"day": day.isoformat(), "number": number}
            write_note(self.spark, self._note, pending_compaction)
            self._replace_batches(**pending_compaction)

    def _replace_batches(self, day: str, number: int) -> None:
        staged_df = self.spark.read.parquet(self._staged).hint("rebalance")
        compacted_df = staged_df.sortWithinPartitions("request_id2").withColumn(
            "batch", F.lit(number)
        )
        folder = self._folder_of(day)
        safe_overwrite_writer(compacted_df, folder).partitionBy("batch").parquet(folder)
        write_note(self.spark, self._note, {})
