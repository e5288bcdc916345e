"""Tests for benchmark decontamination. All benchmark items and paraphrases are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import decontamination, latent
from cohortloom.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from cohortloom.llm.decontamination import (
    BenchmarkItem,
    ItemIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    listed,
    make_edge_case_rows,
    generate_words,
    table,
)

BENCHMARK_ITEM_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)


def make_contaminated_text(seed: int, words: list[str], length: int = 150) -> str:
    filler = generate_words(10_000 + seed, length)
    position = Random(seed).randint(0, length)
    return " ".join(filler[:position] + words + filler[position:])


def replace_random_words(seed: int, words: list[str], fraction: float) -> list[str]:
    positions = Random(seed).sample(range(len(words)), int(fraction * len(words)))
    return [
        f"other{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def find_contaminated_pairs(
    spark, texts: list[str], items: list[list[str]], config: LeakSearchConfig
) -> set[tuple]:
    benchmark = table(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_ITEM_SCHEMA
    )
    leaks = find_leaks(table(spark, list(enumerate(texts))), benchmark, config)
    return set(listed(leaks, "key.doc_id", "item_id"))


def test_recall_against_brute_force(spark):
    items = [generate_words(n, 15 + n % 45) for n in range(120)]
    texts = [
        make_contaminated_text(
            n, replace_random_words(n, items[n % 120], n // 120 * 0.15)
        )
        for n in range(360)
    ]
    texts += [make_contaminated_text(n, []) for n in range(360, 600)]
    config = LeakSearchConfig()
    benchmark_items = [BenchmarkItem(words, []) for words in items]
    expected_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(item.leak(text.split(), config) for item in benchmark_items)
    }
    benchmark = table(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_ITEM_SCHEMA
    )
    flagged = flag_contaminated(
        table(spark, list(enumerate(texts))), benchmark
    ).collect()
    matches = {row.doc_id: row.item_id for row in flagged if row.contaminated}
    assert len(flagged) == 600 and set(range(120)) <= set(matches) <= expected_ids
    assert len(matches) >= 0.97 * len(expected_ids)
    assert all(
        doc_id < 360 and item_id == doc_id % 120 for doc_id, item_id in matches.items()
    )


def test_latent_search_is_selective_on_large_benchmark(spark):
    items = [generate_words(n, 20 + n % 40) for n in range(1_000)]
    texts = [
        make_contaminated_text(n, replace_random_words(n, items[n], 0.1 + n % 3 / 10))
        for n in range(300)
    ]
    items_df = table(
        spark,
        [(n, " ".join(item), "") for n, item in enumerate(items)],
        BENCHMARK_ITEM_SCHEMA,
    )
    items_df = items_df.selectExpr("item_id", "text AS words", "answer", "1 AS part")
    benchmark = decontamination._hash_texts(items_df, ["words", "answer"])
    docs = table(spark, list(enumerate(texts))).selectExpr("text AS words", "0 AS part")
    corpus = decontamination._hash_texts(docs, ["words"])
    rank = decontamination._choose_rank(benchmark)
    space = latent.fit_latent_space(
        corpus.union(benchmark.select(*corpus.columns)), rank
    )

    index = ItemIndex(benchmark.toArrow(), space, LeakSearchConfig())
    span_batches = index.resembling(
        *unpack_binary_column(corpus.toArrow()["words"].combine_chunks(), np.uint32)
    )
    candidate_pairs = {
        (row, item) for batch in span_batches for row, item, _, _ in batch.T.tolist()
    }
    assert sum(row == item for row, item in candidate_pairs) >= 0.97 * len(texts)
    assert len(candidate_pairs) < 0.002 * len(texts) * len(items)


def test_flags_with_tied_items_and_edge_case_rows(spark):
    text = " ".join(generate_words(0, 30))
    rows = make_edge_case_rows(0, text)
    flagged = flag_contaminated(
        table(spark, rows), table(spark, [(1, text), (2, text)], BENCHMARK_ITEM_SCHEMA)
    )
    expected_flags = {True: (True, 2, 2, 1.0), False: (False, 0, None, 0.0)}
    assert listed(flagged) == listed(
        [(doc_id, *expected_flags[doc_text == text]) for doc_id, doc_text in rows]
    )


def test_finds_all_quotations_and_short_items(spark):
    shared_prefix = generate_words(999, 13)
    items = [generate_words(n, 60) for n in range(100)] + [
        shared_prefix + generate_words(n, 50) for n in (100, 101)
    ]
    items += [generate_words(200 + size, size) for size in range(1, 13)]
    quotes = [items[n % 100][n % 41 :][: 13 + n % 8] for n in range(400)]
    quotes += [shared_prefix, *items[102:]]
    texts = [make_contaminated_text(n, quote) for n, quote in enumerate(quotes)]
    texts += [
        " ".join(items[n][:13] + generate_words(300 + n, 40 + n)) for n in range(16)
    ]
    texts += [
        " ".join(generate_words(300 + n, 40 + n) + items[n][-13:]) for n in range(16)
    ]
    quoting_doc_ids = set(range(len(texts)))
    texts += [make_contaminated_text(n, items[n][20:32]) for n in range(50)]
    texts += [" ".join(items[0][start : start + 10]) for start in range(0, 60, 10)]
    config = LeakSearchConfig()
    benchmark_items = [BenchmarkItem(words, []) for words in items]
    expected_pairs = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(str.split, texts))
        for item_id, item in enumerate(benchmark_items)
        if item.leak(words, config)
    }
    assert quoting_doc_ids <= {doc_id for doc_id, _ in expected_pairs}
    assert find_contaminated_pairs(spark, texts, items, config) == expected_pairs


def test_finds_short_items_at_end_of_text_for_every_stride_offset(spark):
    items = [[f"item{size}x{i}" for i in range(size)] for size in range(8, 12)]
    suffixes = [*items, *([*words[:4], "inserted", *words[4:]] for words in items)]
    texts = [
        " ".join(generate_words(length, length - len(suffix)) + suffix)
        for length in range(latent.PASSAGE_WORDS, latent.PASSAGE_WORDS + latent.STRIDE)
        for suffix in suffixes
    ]
    expected = {(doc_id, doc_id % len(items)) for doc_id in range(len(texts))}
    assert find_contaminated_pairs(spark, texts, items, LeakSearchConfig()) == expected


def test_handles_answers_quotations_and_edge_cases_across_blocks(spark):
    question = generate_words(1, 40)
    long_item = generate_words(2, 3_000)
    short_item = ["three", "rare", "words"]
    partial_match = replace_random_words(0, question, 0.45)
    contaminated = [
        make_contaminated_text(1, [*partial_match, "Forty-two."]),
        make_contaminated_text(2, long_item[1_000:1_030]),
        make_contaminated_text(3, ["“THREE,", "rare\n", "words!”"]),
        make_contaminated_text(4, question, 600_000),
        "STRASSE ÉTÉ",
    ]
    clean = [
        make_contaminated_text(5, words)
        for words in (partial_match, ["three very rare words"], question[::-1])
    ]
    items = [
        (1, " ".join(question), "forty two"),
        (None, " ".join(long_item)),
        (4, "straße été"),
    ]
    items += [(3, " ".join(short_item))] * 2 + [(5, None), (6, ""), (7, "?!")]
    docs = table(
        spark,
        [
            *enumerate(contaminated + clean),
            *make_edge_case_rows(100, " ".join(short_item)),
        ],
    )
    result = drop_contaminated(
        docs,
        table(spark, items, BENCHMARK_ITEM_SCHEMA),
        LeakSearchConfig(block_words=2_000),
    )
    assert result.columns == docs.columns
    assert listed(result, "text") == listed(
        [(text,) for text in [*clean, *EDGE_CASE_TEXTS, "other"]]
    )


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_empty_tables(spark, texts):
    docs = table(spark, list(enumerate(texts)))
    benchmark = table(spark, [], BENCHMARK_ITEM_SCHEMA)
    flagged = flag_contaminated(docs, benchmark, LeakSearchConfig(rank=2))
    assert listed(flagged) == [(0, False, 0, None, 0.0)][: len(texts)]


def test_latent_space_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    words = np.concatenate([n % 3 * 24 + rng.permutation(24)[:20] for n in range(200)])
    words = words.astype(np.uint32)
    offsets = lengths_to_offsets(np.full(200, 20))
    texts = spark.createDataFrame(
        pa.table({"part": [0] * 200, "words": pack_binary_column(words, offsets)})
    )
    embeddings = latent.fit_latent_space(texts, 3).embed(
        latent.Passages.of(words, offsets)
    )

    matrix = np.zeros((200, 72))
    matrix[np.arange(200).repeat(20), words] = 1
    matrix *= np.log(202 / (matrix.sum(axis=0) + 1))
    singular_values = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).S[:3]
    assert np.linalg.norm(embeddings, axis=0) == pytest.approx(
        singular_values, rel=0.01
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=80), st.lists(st.integers(0, 5))
)
def test_common_subsequence_matches_dynamic_programming(words, text):
    row = [0] * (len(words) + 1)
    for token in text:
        prev_row = list(row)
        for i, word in enumerate(words):
            row[i + 1] = (
                prev_row[i] + 1 if word == token else max(row[i], prev_row[i + 1])
            )
    assert BenchmarkItem(words, []).common_subsequence(text) == row[-1]
