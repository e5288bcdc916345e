"""Compile multiple regular expressions into one minimal DFA over bytes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from cohortloom.llm.patterns import Alternation, Node, Repeat, parse_pattern

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
BOUNDARY = 0xFF
MOST_PATTERNS = 63
MOST_STATES = 50_000
LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, where byte `b` moves `state` to `transitions[state, classes[b]]`.

    Bit `i` of `accepts[state]` is set if a match of pattern `i` ends in that state.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `data` where a match ends, and the `accepts` bitmask at each.

        The input is split into lanes that are scanned speculatively in lockstep from state 0. Each
        lane is then rescanned from the previous lane's final state until it converges with its
        earlier run. This usually takes a few bytes and gives the same states as a sequential scan.
        """
        num_classes = self.transitions.shape[1]
        table = (self.transitions * num_classes).astype(np.int32).ravel()
        padded = np.pad(data, (0, -len(data) % LANE_BYTES), constant_values=BOUNDARY)
        symbols_by_step = np.ascontiguousarray(
            self.classes.take(padded).reshape(-1, LANE_BYTES).T
        )
        states = np.empty(symbols_by_step.shape, np.int32)
        start_states = state = np.zeros(symbols_by_step.shape[1], np.int32)
        for step, symbols in enumerate(symbols_by_step):
            state = table.take(state + symbols, out=states[step], mode="clip")

        while len(lanes := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1):
            state = start_states[lanes] = states[-1, lanes - 1]
            for step, symbols in enumerate(symbols_by_step):
                state = table[state + symbols[lanes]]
                changed = state != states[step, lanes]
                lanes, state = lanes[changed], state[changed]
                if not len(lanes):
                    break
                states[step, lanes] = state

        is_accepting = np.repeat(self.accepts != 0, num_classes)
        step, lane = np.unravel_index(
            np.flatnonzero(is_accepting.take(states)), states.shape
        )
        positions = lane * LANE_BYTES + step
        order = np.argsort(positions)
        return positions[order], self.accepts[states[step, lane] // num_classes][order]


def compile_automaton(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile `patterns` into a minimal DFA using subset construction and partition refinement.

    Matches are anchored at the first byte unless `anywhere` is set. With `backwards`, the DFA scans
    reversed input. Patterns must be ASCII and may use character classes, groups, alternation,
    greedy quantifiers and the `i` and `s` flags. Other syntax, such as anchors and lookarounds, is
    rejected.
    """
    if len(patterns) > MOST_PATTERNS:
        raise ValueError(f"One automaton holds at most {MOST_PATTERNS} patterns.")
    nfa = _PositionNFA(backwards)
    final_positions = [nfa.add_pattern(pattern) for pattern in patterns]
    positions_by_byte = [nfa.reading(byte) for byte in range(256)]
    symbols = list(dict.fromkeys(positions_by_byte))
    restart = frozenset({0} if anywhere else ())

    subsets = [frozenset({0})]
    state_ids = {frozenset({0}): 0}
    transitions = []
    for subset in subsets:
        reachable = set().union(*(nfa.follow[position] for position in subset))
        targets = [restart | (reachable & symbol) for symbol in symbols]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MOST_STATES:
            raise ValueError(f"The patterns need more than {MOST_STATES} states.")
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, last in enumerate(final_positions) if last & state)
        for state in subsets
    ]
    classes = np.array(
        [symbols.index(positions) for positions in positions_by_byte], np.uint8
    )
    return Automaton(
        classes, *_minimize(np.array(transitions), np.array(accepts, np.int64))
    )


def _minimize(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize a DFA by splitting blocks of states on accept mask and transitions until stable."""

    def factorize(rows: np.ndarray) -> np.ndarray:
        seen = {}
        return np.array([seen.setdefault(row.tobytes(), len(seen)) for row in rows])

    blocks = factorize(accepts)
    while (
        refined := factorize(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    representatives = np.unique(blocks, return_index=True)[1]
    return blocks[transitions[representatives]], accepts[representatives]


class _PositionNFA:
    """Position (Glushkov) NFA, with one state for each pattern position that consumes a byte."""

    def __init__(self, backwards: bool):
        self._direction = -1 if backwards else 1
        self._bytes: list[frozenset] = [frozenset()]
        self.follow: list[set] = [set()]

    def add_pattern(self, pattern: str) -> set:
        """Add `pattern` starting from position 0 and return its accepting positions."""
        last = self._extend({0}, parse_pattern(pattern))
        if 0 in last:
            raise ValueError(f"{pattern} matches the empty text.")
        return last

    def reading(self, byte: int) -> frozenset:
        """Return the positions that match `byte`."""
        return frozenset(
            position
            for position, allowed_bytes in enumerate(self._bytes)
            if byte in allowed_bytes
        )

    def _extend(self, last: set, node: Node) -> set:
        """Append `node` after the positions in `last` and return the new last positions."""
        if isinstance(node, Alternation):
            branches = (branch[:: self._direction] for branch in node.options)
            return set().union(
                *(reduce(self._extend, branch, last) for branch in branches)
            )
        if isinstance(node, Repeat):
            return self._repeat(last, *node)
        position = self._new(node - {BOUNDARY})
        for predecessor in last:
            self.follow[predecessor].add(position)
        return {position}

    def _repeat(
        self, last: set, node: Node, min_count: int, max_count: int | None
    ) -> set:
        for _ in range(min_count):
            last = self._extend(last, node)
        if max_count is None:
            # Use an unreachable dummy position to collect the start positions of `node`.
            dummy = self._new(frozenset())
            last = last | self._extend({dummy}, node)
            for position in last:
                self.follow[position] |= self.follow[dummy]
            return last
        end_positions = set(last)
        for _ in range(max_count - min_count):
            last = self._extend(last, node)
            end_positions |= last
        return end_positions

    def _new(self, allowed_bytes: frozenset) -> int:
        self._bytes.append(allowed_bytes)
        self.follow.append(set())
        return len(self.follow) - 1
