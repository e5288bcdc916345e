"""Skew-resistant window aggregates over each subscription's ordered events.

A window partitioned by subscription would sort all charges of a reseller in one task. Instead, the
events of hot keys are range-partitioned into slices at sampled boundaries. The window runs per
slice, and one summary row per slice carries the running aggregates into the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortloom.operators.skew import (
    sample_for_hot_keys,
    find_hot_keys_in_sample,
    min_hot_key_splits,
    null_safe_isin,
)
from cohortloom.sources.workspace import cached

SLICE_COL = "_slice"

NamedColumns = Mapping[str, Column]


class Timeline:
    """The event ordering within each `key`, and the slice boundaries used to split hot keys.

    `rows` is only sampled, to choose the boundaries. Pass it before any shuffle so that sampling
    costs a single scan. Results are exact regardless of which boundaries are chosen.
    """

    def __init__(self, rows: DataFrame, key: str, order_cols: Sequence[str]):
        self.key = key
        self.order = list(order_cols)
        self._position = F.struct(key, *order_cols)
        with cached(sample_for_hot_keys(rows.select(key, *order_cols))) as sample:
            self.hot = find_hot_keys_in_sample(sample, key)
            self._is_hot = null_safe_isin(key, self.hot)
            self._cut_count, self._cuts = (
                self._draw_cuts(sample) if self.hot else (0, None)
            )

    def look_back(
        self,
        events: DataFrame,
        nearest: NamedColumns | None = None,
        totals: NamedColumns | None = None,
    ) -> DataFrame:
        """Add columns that aggregate the preceding events with the same key.

        A `nearest` column is the expression's last non-null value over those events; a `totals`
        column is its sum, or 0 if there are none. Keys must be non-null, and the ordering must be
        unique within a key. The result keeps the slice column, so a second call needs no shuffle.
        """
        return self._look(events, nearest or {}, totals or {}, ahead=False)

    def look_ahead(
        self,
        events: DataFrame,
        nearest: NamedColumns | None = None,
        totals: NamedColumns | None = None,
    ) -> DataFrame:
        """Like `look_back`, but aggregate the following events."""
        return self._look(events, nearest or {}, totals or {}, ahead=True)

    def _look(
        self,
        events: DataFrame,
        nearest: NamedColumns,
        totals: NamedColumns,
        ahead: bool,
    ) -> DataFrame:
        if SLICE_COL not in events.columns:
            events = self._sliced(events)
        slice_window = _exclusive_window([self.key, SLICE_COL], self.order, ahead)
        windowed = events.withColumns(_window_aggregates(slice_window, nearest, totals))
        if not self.hot:
            return windowed

        # Safe to broadcast: at most one row per boundary and hot key, and both counts are bounded.
        carryover = F.broadcast(self._carried(events, nearest, totals, ahead))
        merged_cols = {
            **{name: F.coalesce(name, f"_carry.{name}") for name in nearest},
            **{
                name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0))
                for name in totals
            },
        }
        joined = windowed.join(carryover, [self.key, SLICE_COL], "left")
        return joined.withColumns(merged_cols).select(*windowed.columns)

    def _carried(
        self,
        events: DataFrame,
        nearest: NamedColumns,
        totals: NamedColumns,
        ahead: bool,
    ) -> DataFrame:
        """For each hot-key slice, aggregate the earlier slices (later if `ahead`) into `_carry`."""
        nearest_by = F.min_by if ahead else F.max_by
        agg_exprs = [F.sum(value).alias(name) for name, value in totals.items()]
        for name, value in nearest.items():
            agg_exprs.append(
                nearest_by(value, F.when(value.isNotNull(), self._position)).alias(name)
            )
        summaries = (
            events.filter(self._is_hot).groupBy(self.key, SLICE_COL).agg(*agg_exprs)
        )
        running_aggs = _window_aggregates(
            _exclusive_window([self.key], [SLICE_COL], ahead),
            {name: F.col(name) for name in nearest},
            {name: F.col(name) for name in totals},
        )
        carry = F.struct(*(value.alias(name) for name, value in running_aggs.items()))
        return summaries.select(self.key, SLICE_COL, carry.alias("_carry"))

    def _draw_cuts(self, sample: DataFrame) -> tuple[int, Column]:
        """Sample slice boundaries from hot-key events and return their count and a sorted array."""
        positions = sample.filter(self._is_hot)
        boundaries = positions.orderBy(F.xxhash64(self._position)).limit(
            min_hot_key_splits(sample)
        )
        count, boundaries_json = boundaries.agg(
            F.count("*"), F.to_json(F.collect_list(self._position))
        ).first()
        # Embed the boundaries as a literal so that every task and retry sees the same values.
        return count, F.sort_array(
            F.from_json(F.lit(boundaries_json), ArrayType(positions.schema))
        )

    def _sliced(self, events: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries at or before a hot-key event, otherwise 0.

        The index is found by binary search in a single expression. A chain of columns would run
        slightly faster, but the optimizer expands such a chain exponentially in its length.
        """
        if not self.hot:
            return events.withColumn(SLICE_COL, F.lit(0))
        position = F.col("_at")

        def search_step(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.get(self._cuts, next_index - 1) <= position, next_index
            ).otherwise(index)

        strides = F.lit(
            [2**power for power in range(self._cut_count.bit_length(), -1, -1)]
        )
        slice_index = F.when(
            position.isNotNull(), F.aggregate(strides, F.lit(0), search_step)
        ).otherwise(0)
        with_position = events.withColumn("_at", F.when(self._is_hot, self._position))
        partitioned = (
            with_position.withColumn(SLICE_COL, slice_index)
            .drop("_at")
            .repartition(self.key, SLICE_COL)
        )
        # This filter blocks predicate pushdown, so the window and the summaries share one exchange.
        return partitioned.filter(F.spark_partition_id() >= 0)


def _exclusive_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], ahead: bool
) -> WindowSpec:
    """Return a window over the preceding rows (following if `ahead`), with the nearest row last."""
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if ahead else F.asc, order_cols)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _window_aggregates(
    window: WindowSpec, nearest: NamedColumns, totals: NamedColumns
) -> dict[str, Column]:
    return {
        **{
            name: F.last(value, ignorenulls=True).over(window)
            for name, value in nearest.items()
        },
        **{
            name: F.coalesce(F.sum(value).over(window), F.lit(0))
            for name, value in totals.items()
        },
    }
