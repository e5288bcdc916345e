"""Detect passwords, keys and tokens using a single automaton for all rules.

One backward pass over the bytes finds every position where a match of any rule starts, at a cost
independent of the number of rules. A second automaton then scans forward from those few positions
to find the longest match.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.automaton import BOUNDARY, compile_automaton
from cohortloom.llm.batches import (
    Batches,
    map_batches,
    slice_batches,
    unpack_binary_column,
)
from cohortloom.llm.columns import text_or_empty


class SecretRule(NamedTuple):
    """A detection rule: a `pattern` match is a secret of this `kind` if it fully matches `confirm`.

    An unconfirmed match is dropped, and its text is not rescanned for this kind.
    """

    kind: str
    pattern: str
    confirm: str | None = None


_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)
_URL_SAFE = "[A-Za-z0-9_-]"

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT + "+", _ASSIGNMENT + "{8,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", ".{16,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", "(?:gh[pousr]|github_pat)_[A-Za-z0-9_]+", ".{40,}"),
    SecretRule("slack_token", f"xox[abprs]-{_URL_SAFE}+", ".{20,}"),
    SecretRule("stripe_key", "[sr]k_live_[A-Za-z0-9]+", ".{24,}"),
    SecretRule("google_key", f"AIza{_URL_SAFE}+", ".{39}"),
    SecretRule("web_token", rf"eyJ{_URL_SAFE}+\.eyJ{_URL_SAFE}+\.{_URL_SAFE}+"),
    SecretRule("bearer", "Bearer [A-Za-z0-9+/_.=-]+", ".{31,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class SecretScanner:
    """Scans text for secrets using automata compiled from a list of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [rule.pattern for rule in rules]
        self._kinds = [rule.kind for rule in rules]
        self._starts = compile_automaton(patterns, anywhere=True, backwards=True)
        forward_dfa = compile_automaton(
            patterns + [rule.confirm or rule.pattern for rule in rules]
        )
        self._classes = forward_dfa.classes.tolist()
        self._transitions = forward_dfa.transitions.tolist()
        self._accepts = forward_dfa.accepts.tolist()

        # For each state, compute the bitmask of patterns that can still match from it.
        reachable, previous = forward_dfa.accepts, None
        while not np.array_equal(reachable, previous):
            reachable, previous = (
                reachable
                | np.bitwise_or.reduce(reachable[forward_dfa.transitions], axis=1),
                reachable,
            )
        self._hopes = reachable.tolist()

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's (kind, start, end) spans in code points, ordered by start, then rule."""
        data, offsets = unpack_binary_column(texts)
        data = np.insert(data, offsets[1:], BOUNDARY)
        offsets = offsets + np.arange(len(offsets))
        raw = data.tobytes()
        spans_by_row = [[] for _ in range(len(texts))]
        row, byte_offset, char_offset = 0, 0, 0
        for rule_index, start, end in self._matches(data, raw):
            if start >= offsets[row + 1]:
                row = np.searchsorted(offsets, start, "right") - 1
                byte_offset, char_offset = offsets[row], 0
            byte_offset, char_offset = start, char_offset + _count_code_points(
                raw[byte_offset:start]
            )
            span = char_offset, char_offset + _count_code_points(raw[start:end])
            spans_by_row[row].append((self._kinds[rule_index], *span))
        return spans_by_row

    def _matches(self, data: np.ndarray, raw: bytes) -> Iterator[tuple[int, int, int]]:
        positions, accepts = self._starts.scan(data[::-1])
        match_ends = [0] * len(self._kinds)
        for start, rule_mask in zip(
            (len(data) - 1 - positions[::-1]).tolist(), accepts[::-1].tolist()
        ):
            for rule_index in range(rule_mask.bit_length()):
                if rule_mask >> rule_index & 1 and start >= match_ends[rule_index]:
                    match_ends[rule_index], confirmed = self._longest(
                        raw, start, rule_index
                    )
                    if confirmed:
                        yield rule_index, start, match_ends[rule_index]

    def _longest(self, raw: bytes, start: int, rule_index: int) -> tuple[int, bool]:
        """Return the end of the rule's longest match from `start`, and whether it is confirmed."""
        state = 0
        position = start
        end = start
        accept_mask = 0
        while self._hopes[state] >> rule_index & 1:
            state = self._transitions[state][self._classes[raw[position]]]
            position = position + 1
            if self._accepts[state] >> rule_index & 1:
                end, accept_mask = position, self._accepts[state]
        return end, bool(accept_mask >> (len(self._kinds) + rule_index) & 1)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and the `spans` (kind, start, end) of secrets in each document's full text.

    Matches of one kind are leftmost-longest and non-overlapping; matches of different kinds may
    overlap. Offsets are in code points, `end` is exclusive, and spans are ordered by start, then by
    rule. Null or empty text has no spans. Each row is scanned independently, regardless of its id.
    Other columns are ignored, and empty input produces empty output.
    """
    scanner = SecretScanner(rules)

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            spans = pa.array(scanner.spans(batch["text"]), pa.list_(_SPAN_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_batches(texts, scan_batches, schema)


def _count_code_points(encoded: bytes) -> int:
    return len(encoded.translate(None, bytes(range(0x80, 0xC0))))
