"""License detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. Every sentence is normalized and replaced by the identifiers of
the known license sentences it contains, and ordered rules are matched against that sequence.
Grants, negations, license names and conjunctions have their own identifiers, so a notice can list
several licenses or negate one. Merely mentioning a license is not a match, and a license's clauses
must appear in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.columns import let, text_or_empty
from cohortloom.llm.license_rules import (
    CATEGORIES,
    CLAUSE_REWRITES,
    CUE_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
    SentencePattern,
)

UNKNOWN = "?"

# Split at end punctuation (except a period after "v" or a list number) or at a line without words.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)(?<!\n[\s#*/]{0,8}\d\.)\s|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Sequence[SentencePattern] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: str = CUE_PATTERN,
    max_gap: int = 2,
) -> DataFrame:
    """Scan the full text of each row and return doc_id, sentence_ids, licenses and category.

    `sentence_ids` lists the known sentences and `licenses` the distinct licenses, both in text
    order. Up to `max_gap` unknown sentences may separate two sentences of a rule. `cues` is a
    prefilter that skips pattern matching on unrelated text, so every sentence targeted by
    `sentence_patterns` must match it. `category` is that of the strictest license, even if a notice
    offers a choice. It is `unknown` if the known sentences match no rule or category, and `none` if
    there are no known sentences, as for null or empty text.

    Rows are processed independently, regardless of id. Other columns are ignored, and empty input
    returns no rows.
    """

    def tag_sentence(sentence: Column) -> Column:
        sentence_ids = _extract_sentence_ids(
            normalize_sentence(sentence), sentence_patterns
        )
        return F.coalesce(F.when(sentence.rlike(cues), sentence_ids), F.lit(UNKNOWN))

    text = text_or_empty()
    sequence = F.array_join(
        F.transform(F.split(text, _SENTENCE_END), tag_sentence), " "
    )
    sequence = F.when(text.rlike(cues), sequence).otherwise(UNKNOWN)
    tagged = docs.select("doc_id", sequence.alias("sequence"))
    matched = tagged.select(
        "doc_id",
        F.array_remove(F.split("sequence", " "), UNKNOWN).alias("sentence_ids"),
        let(F.col("sequence"), lambda seq: _match_licenses(seq, rules, max_gap)).alias(
            "licenses"
        ),
    )
    return matched.withColumn(
        "category", _classify_licenses(F.col("licenses"), F.col("sentence_ids"))
    )


def normalize_sentence(sentence: Column) -> Column:
    """Normalize `sentence` to the form that the sentence patterns expect."""
    text = F.regexp_replace(F.lower(sentence), "licenc", "licens")
    text = F.regexp_replace(text, "©", " c ")
    text = F.regexp_replace(text, r"(?<=\d)\+", " or later ")
    periods_stripped = F.regexp_replace(text, r"(?<!\d)\.|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(periods_stripped, r"[^\p{L}\p{N}.]+", " "))


def _extract_sentence_ids(
    normalized: Column, sentence_patterns: Sequence[SentencePattern]
) -> Column:
    """Return the known sentence ids in `normalized`, in order and space-separated, or null if none."""
    for sentence_pattern in sentence_patterns:
        whole_word_pattern = rf"(?<!\S)(?:{sentence_pattern.pattern})(?!\S)"
        normalized = F.regexp_replace(
            normalized, whole_word_pattern, sentence_pattern.identifier.upper()
        )
    for rewrite in CLAUSE_REWRITES:
        normalized = F.regexp_replace(normalized, *rewrite)
    identifiers = F.regexp_extract_all(normalized, F.lit(r"(?<!\S)[A-Z]\S*"), 0)
    return let(
        identifiers,
        lambda ids: F.when(F.size(ids) > 0, F.lower(F.array_join(ids, " "))),
    )


def _match_licenses(
    sequence: Column, rules: Sequence[LicenseRule], max_gap: int
) -> Column:
    """Replace each rule's matches with `=<license>`, in rule order, and extract the distinct licenses."""
    gap = rf" (?:\{UNKNOWN} ){{0,{max_gap}}}"
    for rule in rules:
        rule_pattern = gap.join(f"(?:{id_pattern})" for id_pattern in rule.sequence)
        sequence = F.regexp_replace(
            sequence, rf"(?<!\S){rule_pattern}(?!\S)", f"={rule.license}"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"=(\S+)"), 1))


def _classify_licenses(licenses: Column, sentence_ids: Column) -> Column:
    def has_license(pattern: str) -> Column:
        return F.exists(licenses, lambda name: name.rlike(pattern))

    category_cases = (
        F.when(has_license(pattern), category)
        for category, pattern in CATEGORIES.items()
    )
    return F.coalesce(
        *category_cases, F.when(F.size(sentence_ids) > 0, "unknown").otherwise("none")
    )
