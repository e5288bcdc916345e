import re
from collections import Counter
from itertools import product
from random import Random

from pyspark.sql import functions as F

from cohortloom.llm import quality
from cohortloom.llm.jobs import REPORTED_SIGNALS
from cohortloom.sources.workspace import materialize
from tests.llm.support import listed, make_edge_case_rows, generate_words, table

WORDS = generate_words(0, 100)

# Synthetic low-quality texts, each keyed by the only rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS[:84] + WORDS[:15]),
    "repeated_lines": "".join(
        f"{word} {n}\nsame\nsame\nsame\n" for n, word in enumerate(WORDS)
    ),
    "stuttering": " ".join(f"{word} " * 3 for word in dict.fromkeys(WORDS)),
    "many_symbols": " | ".join(WORDS),
    "shouting": "!! ".join(WORDS).upper(),
    "few_letters": " ".join(map(str, range(1_000, 1_100))),
    "overlong_words": " ".join(word * 10 for word in WORDS),
}
CLEAN_TEXTS = [
    " ".join(WORDS[:20]),
    " ".join(WORDS[:85] + WORDS[:15]),
    " ".join(generate_words(1, 60_000)),
]
CLEAN_TEXTS += [
    "。\n".join(
        "".join(chr(0x4E00 + 60 * line + n) for n in range(60)) for line in range(50)
    )
]


def compute_expected_signals(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "😀# ", " \n", "A\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    texts += [
        "w " * 8,
        "w " * 9,
        "w " * 30_000,
        *LOW_QUALITY_TEXTS.values(),
        *CLEAN_TEXTS,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(1_000, CLEAN_TEXTS[0])]
    evaluated_df = quality.evaluate_quality(
        table(spark, rows), report=REPORTED_SIGNALS, sample_size=20
    )
    expected = [
        (doc_id, *compute_expected_signals(text or "")) for doc_id, text in rows
    ]
    assert listed(evaluated_df, "doc_id", *REPORTED_SIGNALS) == listed(expected)


def test_distinguishes_ngrams_with_matching_ends_or_numeric_suffixes(spark):
    rng = Random(1)
    texts = ["a b c d e f g h a b w x y z g h", "a b c d e f g 1 a b c d e f g 12"]
    texts += [
        " ".join(rng.choices(["1", "12", "1\x01"], (8, 1, 1), k=n)) for n in range(150)
    ]
    docs_df = table(spark, list(enumerate(texts)))
    evaluated_df = quality.evaluate_quality(docs_df, rules=(), report=REPORTED_SIGNALS)
    expected = [
        (doc_id, *compute_expected_signals(text)) for doc_id, text in enumerate(texts)
    ]
    assert listed(evaluated_df, "doc_id", *REPORTED_SIGNALS) == listed(expected)


def test_detects_single_repeated_ngram_at_any_distance(spark):
    unique_words = [f"w{i}" for i in range(300_000)]
    offsets = [*product(range(6), range(14, 20)), (0, len(unique_words))]
    texts = [
        " ".join(unique_words[:end] + unique_words[start : start + 8])
        for start, end in offsets
    ]
    docs_df = table(spark, list(enumerate(texts)))
    evaluated_df = quality.evaluate_quality(
        docs_df, rules=(), report=["n_repeat_words"], sample_size=0
    )
    assert [row.n_repeat_words for row in evaluated_df.collect()] == [16] * len(texts)


def test_doubled_words_prefilter_has_no_false_negatives(spark):
    rng = Random(2)
    fragments = ["aa ", "aa ", "aa \t  ", "aa\n", "éé ", "b "]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    flagged_df = table(spark, list(enumerate(texts))).select(
        "doc_id", quality.first_rejection([quality.DOUBLED_WORDS]).isNotNull()
    )
    deduplicated_texts = [
        re.sub(r"(?<!\S)(\S+)[ \t]+(?=\1\s)", "", text) for text in texts
    ]
    expected = [
        100 * len(deduplicated) < 60 * len(text)
        for deduplicated, text in zip(deduplicated_texts, texts)
    ]
    assert (
        listed(flagged_df.collect()) == listed(list(enumerate(expected)))
        and 0 < sum(expected) < 300
    )


def test_optimized_plan_splits_text_into_words_once(spark):
    docs_df = materialize(table(spark, [(1, CLEAN_TEXTS[0])]))
    evaluated_df = quality.evaluate_quality(docs_df, report=REPORTED_SIGNALS)
    for result_df in evaluated_df, quality.filter_quality(docs_df):
        assert (
            result_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("array_remove")
            == 1
        )


def test_each_rule_rejects_its_low_quality_text_regardless_of_rule_order(spark):
    docs_df = table(spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS])))
    reason_cols = (
        quality.first_rejection(rules) for rules in (quality.RULES, quality.RULES[::-1])
    )
    expected = [
        (n, name, name)
        for n, name in enumerate([*LOW_QUALITY_TEXTS, *[None] * len(CLEAN_TEXTS)])
    ]
    assert listed(docs_df.select("doc_id", *reason_cols).collect()) == listed(expected)


def test_filter_returns_clean_rows_unchanged(spark):
    docs_df = table(
        spark,
        [
            *enumerate(LOW_QUALITY_TEXTS.values()),
            *make_edge_case_rows(100, CLEAN_TEXTS[0]),
        ],
    )
    filtered_df = quality.filter_quality(docs_df)
    assert listed(filtered_df) == listed(
        docs_df.filter(F.col("text") == CLEAN_TEXTS[0])
    )


def test_rules_short_circuit_after_first_rejection(spark):
    failing_rule = quality.Rule(
        "fails", ("n_words",), lambda count: F.raise_error("reached").isNull()
    )
    docs_df = table(spark, [(1, "short")]).repartition(1)
    assert docs_df.select(
        quality.first_rejection([quality.TOO_SHORT, failing_rule])
    ).first()[0]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    docs_df = table(
        spark,
        [
            (1, "short"),
            (2, "short"),
            (3, LOW_QUALITY_TEXTS["shouting"]),
            (4, CLEAN_TEXTS[0]),
        ],
    )
    profiles = {
        profile.rule.name: profile for profile in quality.profile_rules(docs_df)
    }
    assert [profiles[name].rejected_share for name in LOW_QUALITY_TEXTS] == [
        0.5,
        0,
        0,
        0,
        0,
        0.25,
        0,
        0,
    ]
    a, b, c, d = quality.RULES[:4]
    profile_args = [(a, 0.0, 2.0), (b, 0.5, 10.0), (c, 0.1, 1.0), (d, 0.0, 1.0)]
    assert quality.order_rules(
        [quality.RuleProfile(*args) for args in profile_args]
    ) == [c, b, d, a]


def test_empty_input(spark):
    assert quality.evaluate_quality(table(spark, [])).isEmpty()
