"""Secret scanning tests. All credentials in this module are fake."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import automaton
from cohortloom.llm.automaton import compile_automaton
from cohortloom.llm.secret_scan import BASE_RULES, RULES, SecretScanner, scan_secrets
from tests.llm.support import listed, make_edge_case_rows, table

TEXT_FRAGMENTS = [
    *("token", "API_KEY", "apikey", "PassWd", "password", "ſecret", "AKIA", *"=: '\""),
    *("0123abcd", "0123abcd" * 3, "X7X7X7", "x", "é", "😀", "\n", "token=", " " * 30),
]


def brute_force(text: str) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes(monkeypatch):
    monkeypatch.setattr(automaton, "LANE_BYTES", 7)
    scanner = SecretScanner(RULES)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def check_matches_reference(texts):
        assert scanner.spans(pa.array(texts)) == list(map(brute_force, texts))

    check_matches_reference()


def test_handles_edge_case_rows_and_long_texts(spark):
    texts = [
        "token=token = abcdefghij",
        "token=1234567 secret:12345678",
        "a" * 31,
        "a" * 31,
    ]
    texts += [
        "é " * 1_500_000 + "AKIA0123456789AB",
        "f" * 100_000,
        "token" + " " * 9_999 + "=" * 9,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(100, "😀 secret = '" + "ab" * 16)]
    actual = scan_secrets(table(spark, rows), BASE_RULES).collect()
    expected = [(doc_id, brute_force(text or "")) for doc_id, text in rows]
    assert listed(
        [(row.doc_id, list(map(tuple, row.spans))) for row in actual]
    ) == listed(expected)
    assert scan_secrets(table(spark, [])).isEmpty()


def test_detects_each_additional_secret_type():
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 20,
        "stripe_key": "sk_live_" + "X" * 24,
        "google_key": "AIza" + "X" * 35,
        "web_token": "eyJXXXX.eyJXXXX.XXXX",
        "bearer": "Bearer " + "X" * 24,
        "url_password": "://someone:madeup@",
    }
    texts = [f"é {sample} é" for sample in samples.values()] + [
        "ghp_short, Bearer of http://a:1/"
    ]
    expected = [[(kind, 2, 2 + len(sample))] for kind, sample in samples.items()] + [[]]
    assert SecretScanner(RULES).spans(pa.array(texts)) == expected


def test_automaton_accepts_same_strings_as_its_patterns():
    patterns = [r"(ab|c)*d", r"a{2,3}(b?c+)+", r"(?i)[^a]\d.", r"(a*b*)*c\S"]
    dfa = compile_automaton(patterns)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.text("abcdA1 \n", max_size=7))
    def check_matches_reference(text):
        state = 0
        for byte in text.encode():
            state = dfa.transitions[state, dfa.classes[byte]]
        match_flags = [bool(re.fullmatch(pattern, text)) for pattern in patterns]
        assert dfa.accepts[state] == np.dot(match_flags, [1, 2, 4, 8])

    check_matches_reference()


def test_generated_patterns_follow_python_regex_semantics():
    atoms = [*"abA.{]", r"\.", r"\x61", r"\W", "[]a]", "[^]b]", r"[\](|]", "[A-a]"]
    groups = ["({})", "(?:{}|)", "(?i:{})", "(?s-i:{})"]
    quantifiers = ["", "*", "+", "?", "{2}", "{,2}", "{1,}", "{1,2}"]

    def build_group_strategy(children):
        joined = st.builds(
            str.join, st.sampled_from(["", "|"]), st.lists(children, max_size=3)
        )
        grouped = st.builds(str.format, st.sampled_from(groups), joined)
        return st.builds(str.__add__, grouped, st.sampled_from(quantifiers))

    patterns = st.recursive(st.sampled_from(atoms), build_group_strategy, max_leaves=5)
    texts = [
        "".join(chars) for size in range(4) for chars in product("abA]\n", repeat=size)
    ]

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(st.sampled_from(["", "(?i)", "(?s)"]), patterns, st.booleans())
    def check_matches_reference(flags, body, backwards):
        pattern = f"{flags}{body}b"
        dfa = compile_automaton([pattern], backwards=backwards)
        for text in texts:
            state = 0
            for byte in text.encode()[:: -1 if backwards else 1]:
                state = dfa.transitions[state, dfa.classes[byte]]
            assert dfa.accepts[state] == bool(re.fullmatch(pattern, text))

    check_matches_reference()


def test_automaton_is_minimal():
    assert len(compile_automaton(["abb"], anywhere=True).accepts) == 4
    assert len(compile_automaton(["(a|b)*abb"]).accepts) == 5
    assert len(compile_automaton(["xa+|ya+|zaa*"]).accepts) == 4


@pytest.mark.parametrize(
    "pattern",
    ["^a", r"a\b", r"(a)\1", "a(?=b)", "a+?", "a++", "a*", "(?x)a", "(a", "é"],
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_automaton([pattern])
