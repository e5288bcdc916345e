import re
from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from cohortloom.llm.frames import with_prefix_sum
from cohortloom.llm.mixing import mix_sources, plan_mix
from tests.llm.support import make_edge_case_rows, generate_words, table


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^ \t-\r]+", text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows for five sources of 10, 9,000, 0, 700 and 290 words, in weight assignment order."""
    sizes_by_source = {"B": [10], "a": [300] * 30, "b": [0], "é": [70] * 10}
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    generated_rows = [
        (n, "\n".join(generate_words(n, size)), source)
        for n, (source, size) in enumerate(doc_specs)
    ]
    edge_case_rows = make_edge_case_rows(100, " ".join(generate_words(1, 70)))
    padding_words = 290 - sum(count_words(text) for _, text in edge_case_rows)
    return [*generated_rows, *edge_case_rows, (200, "w " * padding_words)]


@pytest.fixture(scope="module")
def plan(spark, rows) -> list:
    return plan_mix(table(spark, rows), (5, 2, 1)).collect()


def test_targets_are_capped_redistributed_and_met_exactly(plan, rows):
    # Every source except "a" is capped at three times its size; "a" gets the rest of the 10,000 words.
    targets = {"B": 30, "a": 7_000, "b": 0, "é": 2_100, None: 870}
    words_by_source = Counter()
    for row in plan:
        words_by_source[row.source] += row.taken
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row["size"]
        )
    assert words_by_source == Counter(targets) and len(plan) == len(rows)


def test_source_is_sampled_in_draw_order_with_one_truncated_document(plan):
    sorted_draws = sorted((row.draw, row.taken) for row in plan if row.source == "a")
    assert [word_count for _, word_count in sorted_draws] == [300] * 23 + [100] + [
        0
    ] * 6


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    spark, rows, plan, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = (
        table(spark, rows[::-1]).withColumn("n_chars", F.length("text")).repartition(3)
    )
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    assert mixed_df.dtypes == docs_df.dtypes
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += count_words(row.text)
        assert row.n_chars == len(row.text) and row["cut"] == "extra"
        assert any(text and text.startswith(row.text) for _, text, *_ in rows)
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts


def test_named_weights_and_truncation_of_long_duplicate_rows(spark):
    long_text = " ".join(generate_words(0, 50_000))
    docs_df = table(spark, [(1, long_text, None)] * 4 + [(2, "left out", "other")])
    mixed_rows = mix_sources(docs_df, {None: 1}, share=0.625).collect()
    assert sorted(count_words(row.text) for row in mixed_rows) == [
        25_001,
        50_000,
        50_000,
    ]


def test_empty_input_and_negative_weights(spark):
    assert mix_sources(table(spark, []), (5, 2, 1)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(table(spark, []), (1, -1))


def test_prefix_sum_handles_skewed_group_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbers_df = spark.range(3_000).withColumn(
        "group", F.when(F.col("id") % 10 == 0, "tens")
    )
    prefix_sum_df = with_prefix_sum(numbers_df, F.col("id"), ["id"], by=["group"])
    running_totals = Counter()
    for row in sorted(prefix_sum_df.collect()):
        assert row.before == running_totals[row.group]
        running_totals[row.group] += row.id


def test_random_sources_match_reference_water_filling_and_truncation(spark):
    rng = Random(0)
    sources = [f"s{int(rng.expovariate(0.3)):02}" for _ in range(400)]
    docs = [(n, "w " * rng.randint(0, 60), source) for n, source in enumerate(sources)]
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += count_words(text)
    weights, targets, remaining = (
        dict(zip(sorted(sizes), cycle((5, 2, 1)))),
        {},
        sizes.total(),
    )
    while weights:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
        remaining -= sum(capped.values())

    plan = sorted(
        plan_mix(table(spark, docs), (5, 2, 1)).collect(), key=lambda row: row.draw
    )
    budgets = {name: int(target + 0.5) for name, target in targets.items()}
    expected_counts = Counter()
    for row in plan * 3:
        word_count = min(count_words(docs[row.doc_id][1]), budgets[row.source])
        expected_counts[row.doc_id] += word_count
        budgets[row.source] -= word_count
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.doc_id: row.taken for row in plan} == dict(expected_counts)
