"""Tests that skew-aware operators match their naive equivalents and balance work across tasks."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortloom.operators import components, skew
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.charges import add_attempt_history, build_charge_timeline
from cohortloom.operators.matrix import join_payments, partition_members_and_payments
from cohortloom.operators.quantiles import BUCKET_WIDTH, exact_percentiles
from cohortloom.operators.timeline import SLICE_COL, Timeline
from cohortloom.plans.estimates import approx_payer_matrix
from cohortloom.plans.fraud import linked_subscription_groups
from cohortloom.plans.inputs import load_matrix_inputs
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Tables
from tests.extracts import at, write_extract
from tests.support import assert_frames_equal, collect_sorted_rows, run_sql

NUM_ROWS = 60_000


@pytest.fixture
def events(spark):
    """Skewed events: a third have key 0 (half of them at the same time), a sixth a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000 + 1)
    time = F.when(row_id % 6 == 0, 500).otherwise(F.pmod(F.hash(row_id), 1000))
    sparse_value = F.when(row_id % 4001 == 0, row_id)
    ids_df = spark.range(NUM_ROWS, numPartitions=24)
    return ids_df.select(
        "id", key.alias("key"), time.alias("time"), sparse_value.alias("rare")
    )


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)


def test_find_hot_keys_estimates_row_counts(events):
    hot_key_counts = skew.find_hot_keys(events, "key")
    assert hot_key_counts == pytest.approx(
        {0: NUM_ROWS / 3, None: NUM_ROWS / 6}, rel=0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    lookup_df = spark.range(700).select(
        (F.col("id") % 600).alias("key"), F.col("id").alias("found")
    )
    assert_frames_equal(
        skew.salted_join(events, lookup_df, "key", how),
        events.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("columns", ["*", "key"], ids=["distinct rows", "copies"])
def test_salted_join_spreads_hot_keys_across_partitions(
    spark, events, shuffled_joins, columns
):
    joined_df = skew.salted_join(
        events.select(columns), spark.range(1001).toDF("key"), "key", "left"
    )
    partition_sizes = Counter(
        joined_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert max(partition_sizes.values()) < NUM_ROWS / 4


def test_many_to_many_hot_key_is_spread_across_partitions(
    spark, tmp_path, shuffled_joins
):
    weeks = [at("2015-06-01") + timedelta(weeks=week) for week in range(4)]
    data = write_extract(
        tmp_path,
        subscriptions=[
            (request_id, "quiz", start, 1)
            for request_id in (1, 2)
            for start in weeks[:2]
        ],
        signup_transactions=[(1, 1, f"source {n}") for n in range(4_000)]
        + [(2, 1, "source 0")],
        payments=[(n, 1 + (n == 0), weeks[n % 4], 2) for n in range(4_000)] * 2,
    )
    members, successful_payments, partitioning = load_matrix_inputs(
        Tables(spark, data), Attribution.DECLARED, AS_OF
    )
    joined_df = join_payments(
        *partition_members_and_payments(members, successful_payments, *partitioning)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    cell_counts = (
        approx_payer_matrix(spark, data)
        .groupBy("approx_payers", "approx_payments")
        .count()
    )
    assert collect_sorted_rows(cell_counts) == [
        (1, 999, 7_998),
        (1, 1_000, 24_000),
        (2, 1_000, 2),
    ]


def test_salted_join_keeps_all_rows_when_hot_keys_exceed_limit(spark):
    num_keys = skew.MOST_HOT_KEYS + 200
    num_rows = num_keys * 2 * skew.HOT_ROWS
    facts_df = spark.range(num_rows).withColumn("key", F.col("id") % num_keys)
    assert len(skew.find_hot_keys(facts_df, "key")) == skew.MOST_HOT_KEYS
    assert (
        skew.salted_join(facts_df, spark.range(num_keys).toDF("key"), "key").count()
        == num_rows
    )


@pytest.mark.parametrize("limit", [0, 1_000])
def test_semi_join_broadcasts_only_small_key_sets(
    spark, events, monkeypatch, shuffled_joins, limit
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", limit)
    matched_df = skew.semi_join(events, spark.range(5).toDF("key"), "key")
    assert (
        "Broadcast" in matched_df._jdf.queryExecution().executedPlan().toString()
    ) == (limit > 0)
    assert_frames_equal(matched_df.select(*events.columns), events.filter("key < 5"))


def test_table_over_size_limit_is_not_broadcast(spark, events, shuffled_joins):
    joined_df = events.join(
        skew.broadcast_if_small(spark.range(10**9).toDF("key")), "key"
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("look", "direction"), [("look_back", F.asc), ("look_ahead", F.desc)]
)
def test_timeline_matches_native_window(events, look, direction):
    events = events.dropna(subset=["key"])
    windowed_df = getattr(Timeline(events, "key", ["time", "id"]), look)(
        events,
        nearest={"neighbour": F.col("id"), "last_rare": F.col("rare")},
        totals={"total": F.col("rare")},
    )
    window = Window.partitionBy("key").orderBy(direction("time"), direction("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "neighbour": F.lag("id").over(window),
        "last_rare": F.last("rare", ignorenulls=True).over(preceding_window),
        "total": F.coalesce(F.sum("rare").over(preceding_window), F.lit(0)),
    }
    assert_frames_equal(
        windowed_df.drop(SLICE_COL), events.withColumns(expected_columns)
    )
    assert (
        windowed_df.groupBy("key", SLICE_COL).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 12
    )


def test_timeline_matches_native_window_at_max_slice_count(events, monkeypatch):
    monkeypatch.setattr(skew, "PIECES_PER_PARTITION", skew.MOST_PIECES)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    events = events.dropna(subset=["key"])
    windowed_df = Timeline(events, "key", ["time", "id"]).look_back(
        events, totals={"place": F.lit(1)}
    )
    row_index = (
        F.row_number()
        .over(Window.partitionBy("key").orderBy("time", "id"))
        .cast("long")
        - 1
    )
    result = windowed_df.toArrow()
    assert_frames_equal(
        result.drop_columns(SLICE_COL), events.withColumn("place", row_index)
    )
    assert len(result[SLICE_COL].unique()) > skew.MOST_PIECES / 2


def test_attempt_history_excludes_simultaneous_attempts_across_slices(events):
    columns = ("key", "time", "id", F.col("id") % 7 == 0)
    attempts = events.dropna(subset=["key"]).select(*columns)
    attempts = attempts.toDF("request_id2", "payment_date", "id", "succeeded")
    payment_date = F.col("payment_date")
    succeeded = F.col("succeeded")
    window = Window.partitionBy("request_id2").orderBy(payment_date)
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "tried_at": F.max(payment_date).over(preceding_window),
        "paid_at": F.max(F.when(succeeded, payment_date)).over(preceding_window),
        "tries": F.count("*").over(preceding_window),
        "successes": F.count_if(succeeded).over(preceding_window),
    }
    duplicated_df = attempts.union(attempts)
    assert_frames_equal(
        add_attempt_history(duplicated_df, build_charge_timeline(duplicated_df)),
        attempts.withColumns(expected_columns),
    )


def simulate_executor_loss(spark) -> None:
    """Unregister every other shuffle map output, as if one of two executors had been lost."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().toList()
    for shuffle in (shuffles.apply(i) for i in range(shuffles.size())):
        status = shuffle._2()
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, block_manager_id)
    tracker.incrementEpoch()


def test_recomputation_after_executor_loss_is_deterministic(
    spark, events, shuffled_joins
):
    events = events.dropna(subset=["key"])
    timeline = Timeline(events, "key", ["time", "id"])
    indexed_df = timeline.look_back(events.distinct(), totals={"place": F.lit(1)})
    joined_df = skew.salted_join(
        indexed_df, spark.range(1001).toDF("key"), "key", hot=timeline.hot
    )
    rows_before_loss = sorted(joined_df.collect())
    simulate_executor_loss(spark)
    assert (
        len(rows_before_loss) == events.count()
        and sorted(joined_df.collect()) == rows_before_loss
    )


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(3)

    def generate_value() -> int | None:
        return rng.choice([None, 7, rng.randrange(-BUCKET_WIDTH, 9 * BUCKET_WIDTH)])

    groups = {
        size: [generate_value() for _ in range(size)]
        for size in (1, 2, 3, 10, 15, 30, 500)
    }
    groups |= {0: [None, None], -1: [BUCKET_WIDTH * i for i in range(10)]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}

    def compute_expected_row(group: int) -> tuple:
        values = sorted(value for value in groups[group] if value is not None)
        ranks = (
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        )
        percentile_values = (values[rank - 1] if rank else None for rank in ranks)
        return group, len(groups[group]), len(values), *percentile_values

    df = spark.createDataFrame(rows, "key int, value long")
    result = exact_percentiles(df, ["key"], "value", percentiles)
    assert collect_sorted_rows(result) == [
        compute_expected_row(group) for group in sorted(groups)
    ]


def find_connected_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_sets = set()
    while neighbours:
        visited = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - visited
        component_sets.add(frozenset(visited))
    return component_sets


def test_connected_components_across_many_small_blocks(spark, monkeypatch):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1_500, node) for node in range(1_000, 1_300)]
    random_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(250)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        (-(2**63), 2**63 - 1),
        (2**63 - 2, 2**63 - 3),
        (-7, -7),
    ]
    rng.shuffle(edges)
    calls = []
    original_local_roots = components._local_roots
    monkeypatch.setattr(
        components,
        "_local_roots",
        lambda *args: calls.append(args) or original_local_roots(*args),
    )

    edges_df = spark.createDataFrame(edges, "a long, b long")
    result = components.connected_components(edges_df, edges_in_memory=40)
    nodes_by_component = defaultdict(list)
    for node, component in result.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
    assert 3 <= len(calls) <= 16


@pytest.mark.parametrize("extract", ["awkward", "sample"])
def test_linked_groups_match_bfs_reference(spark, request, extract):
    data = request.getfixturevalue(extract)
    transactions = run_sql(
        "FROM signup_transactions WHERE request_id2 + vid IS NOT NULL", data
    )
    expected = []
    for group in find_connected_components(
        (row["request_id2"], str(row["vid"])) for row in transactions.to_pylist()
    ):
        subscription_ids = [node for node in group if isinstance(node, int)]
        summary = (
            min(subscription_ids),
            len(subscription_ids),
            len(group) - len(subscription_ids),
        )
        expected += [
            (member, *summary)
            for member in subscription_ids
            if len(subscription_ids) > 1
        ]
    assert collect_sorted_rows(linked_subscription_groups(spark, data)) == sorted(
        expected
    )


def test_linked_groups_are_empty_without_shared_visits(spark, tmp_path):
    data = write_extract(
        tmp_path, signup_transactions=[(1, 1, "a"), (1, 1, "b"), (2, None, "a")]
    )
    assert linked_subscription_groups(spark, data).isEmpty()
