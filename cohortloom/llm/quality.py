"""Document quality rules, applied as a cascade that short-circuits on the first rejection.

Each rule is profiled on a sample to estimate its cost and rejection rate. Rules then run in
descending order of rejections per second, so low-quality documents are dropped before the expensive
rules run. The order never changes which documents are kept. Each text is tokenized once, and the
result is shared by all rules.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.columns import NON_SPACE, let, text_or_empty, replace_chars, words
from cohortloom.sources.workspace import materialize

REPEAT_WINDOW = 8
SAMPLE_SIZE = 1_000

# Timings below this threshold are measurement noise.
MIN_COST_SECONDS = 1e-3

# Number of timed runs per rule. The fastest is used, since the first run includes compilation.
TIMING_TRIALS = 2

SYMBOLS = "#*$%&|<>"

# Matches scripts written without spaces between words, and their punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
    r"\p{IsTibetan}\u3000-\u30FF\uFF00-\uFF65]+"
)

# Matches a word that is immediately repeated on the same line.
_DOUBLED_WORD_PATTERN = rf"(?<!{NON_SPACE})({NON_SPACE}++)[ \t]++(?=\1(?!{NON_SPACE}))"

# Lowercase ASCII letters and spaces make up most text, and no character-class signal counts them.
_PLAIN_TEXT_PATTERN = "[a-z ]+"


def _build_text_parts() -> Column:
    """Build a struct of `text`, its `words`, and `rest` (the text with a-z and spaces removed)."""
    text = text_or_empty()
    rest = F.regexp_replace(text, _PLAIN_TEXT_PATTERN, "")
    return F.struct(text.alias("text"), words(text).alias("words"), rest.alias("rest"))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _total_token_length(tokens: Column) -> Column:
    return F.length(F.concat_ws("", tokens))


def _doubled_words(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.zip_with(
        tokens, next_tokens, lambda word, next_word: F.when(word == next_word, word)
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by n-grams of `REPEAT_WINDOW` words that occur more than once.

    A hash pre-check rules out most texts; only the remainder sort their n-grams for an exact count.
    Two equal n-grams contain equal (n-2)-grams at three offsets, and at one of those offsets neither
    start index is 2 mod 3. The pre-check can therefore skip every third position.
    """

    # Inside a lambda, `slice` copies the whole array, which would take quadratic time.
    def ngram_at(start: Column, length: int) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(length)]

    def encode_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *ngram_at(start, REPEAT_WINDOW), F.lit("\t"), start.cast("string")
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def filter_duplicates(ngrams: Column) -> Column:
            def is_duplicate(entry: Column, index: Column) -> Column:
                previous, current, following = (
                    F.get(ngrams, index + offset) for offset in (-1, 0, 1)
                )
                return (current == previous) | (current == following)

            return F.filter(sorted_entries, is_duplicate)

        duplicates = let(
            F.transform(sorted_entries, lambda x: F.substring_index(x, "\t", 1)),
            filter_duplicates,
        )
        starts = F.transform(
            duplicates, lambda x: F.substring_index(x, " ", -1).cast("int")
        )
        return F.sort_array(starts)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    last_start = F.size(tokens) - REPEAT_WINDOW
    hash_starts = F.concat(
        *(F.sequence(F.lit(first), last_start + 2, F.lit(3)) for first in (0, 1))
    )
    hashes = F.transform(
        hash_starts, lambda start: F.xxhash64(*ngram_at(start, REPEAT_WINDOW - 2))
    )
    entries = F.transform(F.sequence(F.lit(0), last_start), encode_ngram)
    exact_count = let(
        let(F.sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return (
        F.when(last_start < 1, 0)
        .when(_count_duplicates(hashes) > 0, exact_count)
        .otherwise(0)
    )


# Quality signals, computed from the text parts struct. Line counts exclude blank lines.
SIGNALS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda parts: F.size(parts.words),
    "word_chars": lambda parts: _total_token_length(parts.words),
    "doubled_chars": lambda parts: _total_token_length(
        let(parts.words, _doubled_words)
    ),
    "n_repeat_words": lambda parts: let(parts.words, _count_repeated_ngram_words),
    "n_symbols": lambda parts: _count_matching_chars(parts.rest, f"[{SYMBOLS}]+"),
    "n_capitals": lambda parts: _count_matching_chars(parts.rest, r"\p{Lu}+"),
    "n_non_letters": lambda parts: _count_matching_chars(
        parts.rest, r"[^\p{L}\p{M}\x20\x09-\x0D]+"
    ),
    "unspaced_chars": lambda parts: _count_matching_chars(
        parts.rest, _UNSPACED_SCRIPT_PATTERN
    ),
    "stutter_chars": lambda parts: _count_matching_chars(
        parts.text, _DOUBLED_WORD_PATTERN
    ),
    "n_code_points": lambda parts: F.length(parts.text),
    "n_lines": lambda parts: F.size(_non_blank_lines(parts.text)),
    "n_dup_lines": lambda parts: _count_duplicates(_non_blank_lines(parts.text)),
}


@dataclass(frozen=True)
class Rule:
    """A rejection rule: `test` takes the named `signals` and is true for documents to reject."""

    name: str
    signals: Sequence[str]
    test: Callable[..., Column]

    def rejects(
        self, precomputed: Sequence[str], parts: Column | None = None
    ) -> Column:
        """Apply `test`, reading `precomputed` signals from columns and computing others from `parts`."""
        values = (
            F.col(name) if name in precomputed else _compute_signal(name, parts)
            for name in self.signals
        )
        return self.test(*values)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    rule: Rule
    rejected_share: float
    seconds: float


def ratio_rule(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    """Build a rule that rejects when signal `numerator` exceeds `percent`% of signal `denominator`."""
    return Rule(
        name,
        (numerator, denominator),
        lambda value, total: 100 * value > percent * total,
    )


def _has_overlong_words(length: Column, count: Column, unspaced: Column) -> Column:
    """Check for over 20 characters per word on average, in text that is mostly space-delimited."""
    return (length > 20 * count) & (2 * unspaced < length)


def _has_excess_doubled_words(
    length: Column, in_words: Column, doubled: Column, stutter: Column
) -> Column:
    """Check if doubled words exceed 40% of the text, testing a cheaper upper bound before the regex."""
    return (100 * (doubled + length - in_words) > 40 * length) & (
        100 * stutter > 40 * length
    )


TOO_SHORT = Rule("too_short", ("n_words",), lambda count: count < 20)
REPEATED_PASSAGES = ratio_rule("repeated_passages", "n_repeat_words", "n_words", 30)
DOUBLED_WORDS = Rule(
    "stuttering",
    ("n_code_points", "word_chars", "doubled_chars", "stutter_chars"),
    _has_excess_doubled_words,
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    DOUBLED_WORDS,
    ratio_rule("many_symbols", "n_symbols", "n_code_points", 4),
    ratio_rule("shouting", "n_capitals", "n_code_points", 40),
    ratio_rule("few_letters", "n_non_letters", "n_code_points", 60),
    Rule(
        "overlong_words",
        ("n_code_points", "n_words", "unspaced_chars"),
        _has_overlong_words,
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = SAMPLE_SIZE,
    precomputed: Sequence[str] = (),
    seed: int = 0,
) -> list[RuleProfile]:
    """Profile each rule independently on about `sample_size` documents sampled from all of `docs`.

    A rule's cost is its job's runtime minus that of a baseline job that only reads the sample. It
    excludes the text parts and the `precomputed` signals, which are computed regardless.
    """
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sampled_texts = docs.select("text").sample(fraction, seed=seed)
    sample_df = materialize(
        _with_parts_and_signals(sampled_texts, precomputed)
    ).coalesce(1)
    parts = F.col("parts")

    def time_predicate(predicate: Column) -> tuple[float, float]:
        rate_df = sample_df.agg(F.avg(predicate.cast("int")))
        start = perf_counter()
        rate = rate_df.collect()[0][0]
        return rate or 0.0, perf_counter() - start

    def benchmark(predicate: Column) -> tuple[float, float]:
        return min(time_predicate(predicate) for _ in range(TIMING_TRIALS))

    overhead = benchmark(parts.isNull())[1]
    results = ((rule, *benchmark(rule.rejects(precomputed, parts))) for rule in rules)
    return [
        RuleProfile(rule, rate, max(seconds - overhead, MIN_COST_SECONDS))
        for rule, rate, seconds in results
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per second, breaking ties by lower cost."""
    ranked = sorted(profiles, key=lambda p: (-p.rejected_share / p.seconds, p.seconds))
    return [profile.rule for profile in ranked]


def first_rejection(cascade: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects `text`, or null. Later rules are skipped."""
    return let(_build_text_parts(), lambda parts: _first_rejection(cascade, (), parts))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return `doc_id`, the signals named in `report`, `rejected_by` and `kept` for each input row.

    If several rules match, `rejected_by` names the one that ran first, which can vary between runs.
    Null text is treated as empty: all its signals are 0 and it is rejected as too short. Each row is
    evaluated independently on its full text, regardless of its id. Other columns are ignored, and
    empty input produces empty output.
    """
    cascade = order_rules(profile_rules(docs, rules, sample_size, report))
    signals_df = _with_parts_and_signals(docs.select("doc_id", "text"), report)
    reason = _first_rejection(cascade, report, F.col("parts")).alias("rejected_by")
    return signals_df.select("doc_id", *report, reason).withColumn(
        "kept", F.isnull("rejected_by")
    )


def filter_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` would keep, preserving all columns."""
    cascade = order_rules(profile_rules(docs, rules, sample_size))
    return docs.filter(first_rejection(cascade).isNull())


def _first_rejection(
    cascade: Sequence[Rule], precomputed: Sequence[str], parts: Column
) -> Column:
    reasons = (F.when(rule.rejects(precomputed, parts), rule.name) for rule in cascade)
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def _with_parts_and_signals(docs: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Replace the `text` column with the `parts` struct and one column per signal in `signals`."""
    parts_df = docs.withColumn("parts", _build_text_parts()).drop("text")
    return parts_df.withColumns(
        {name: _compute_signal(name, F.col("parts")) for name in signals}
    )


def _compute_signal(signal: str, parts: Column) -> Column:
    return SIGNALS[signal](parts).cast("long")
