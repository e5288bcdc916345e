"""Track inactivity gaps between a subscription's successful payments, correcting for late data."""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortloom.streaming.keyed import reduce_in_tasks

# Ids that differ only in this many trailing characters share one state entry and one Python call.
BLOCK_KEY_LENGTH = 2

# Sentinel end time for the open-ended gap after the last successful payment.
_MAX_MICROSECONDS = 2**63 - 1

_CHANGES_SCHEMA = "payer string, since long, until long, withdrawn boolean"


def track_inactivity_changes(
    successes_df: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Emit the inactivity gaps that each micro-batch adds or retracts (flagged as `withdrawn`).

    A gap spans from one successful payment (`since`) to the next (`until`, null after the last one)
    and is longer than `gap_threshold`. The keyed state stores the start and end of each run of
    payments with no gap, so a batch reads only the runs of the id blocks it touches. No gap fits
    within a time bucket of length `gap_threshold`, so each task pre-aggregates to the first and
    last timestamp per bucket, which also mitigates skew from a hot subscription.
    """
    threshold_micros = gap_threshold // timedelta(microseconds=1)

    def merge_intervals(intervals: list[list[int]]) -> list[list[int]]:
        runs = []
        for start, end in sorted(intervals):
            if runs and start - runs[-1][1] <= threshold_micros:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
        return runs

    def find_gaps(runs: list[list[int]]) -> set[tuple[int, int]]:
        return set(
            zip(
                (end for _, end in runs),
                [*(start for start, _ in runs[1:]), _MAX_MICROSECONDS],
            )
        )

    def update_state(
        block_key, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        runs_by_payer = json.loads(state.get[0]) if state.exists else {}
        old_gaps_by_payer = {}
        for pdf in pdfs:
            new_intervals = defaultdict(list)
            for payer, *interval in pdf[["payer", "first", "last"]].itertuples(
                False, None
            ):
                new_intervals[payer].append(interval)
            for payer, intervals in new_intervals.items():
                existing_runs = runs_by_payer.get(payer, [])
                old_gaps_by_payer.setdefault(payer, find_gaps(existing_runs))
                runs_by_payer[payer] = merge_intervals(existing_runs + intervals)
        state.update((json.dumps(runs_by_payer),))
        changes = [
            (payer, *gap, gap in old_gaps)
            for payer, old_gaps in old_gaps_by_payer.items()
            for gap in old_gaps ^ find_gaps(runs_by_payer[payer])
        ]
        if changes:
            yield pd.DataFrame(
                changes, columns=["payer", "since", "until", "withdrawn"]
            )

    payer = F.col("request_id2").cast("string")
    paid_at = _to_epoch_micros(F.col("payment_date"))
    intervals_df = successes_df.select(
        payer.alias("payer"),
        (paid_at - F.pmod(paid_at, threshold_micros)).alias("period"),
        paid_at.alias("first"),
    ).withColumn("last", F.col("first"))
    bounds_df = reduce_in_tasks(
        intervals_df, ["payer", "period"], first="min", last="max"
    )
    keyed_df = bounds_df.withColumn(
        "block", F.left("payer", F.length("payer") - BLOCK_KEY_LENGTH)
    )
    changes_df = keyed_df.groupBy("block").applyInPandasWithState(
        update_state,
        _CHANGES_SCHEMA,
        "runs string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.select(
        F.col("payer")
        .cast(successes_df.schema["request_id2"].dataType)
        .alias("request_id2"),
        _from_epoch_micros(F.col("since")).alias("since"),
        _from_epoch_micros(F.nullif("until", F.lit(_MAX_MICROSECONDS))).alias("until"),
        "withdrawn",
    )


def _to_epoch_micros(timestamp: Column) -> Column:
    """Convert to epoch microseconds to avoid time zone shifts and year overflows in Python."""
    return ((timestamp - _epoch()).cast("decimal(19, 6)") * 1_000_000).cast("long")


def _from_epoch_micros(microseconds: Column) -> Column:
    return F.timestamp_add("MICROSECOND", microseconds, _epoch())


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
