"""Parse a rule's regex into an AST of alternations, repeats and byte sets for building an automaton."""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TOKEN = re.compile(
    r"""(?P<flags> \(\?[is]+\) )
      | (?P<group> \( (?: \?(?P<on>[is]*)(?:-(?P<off>[is]+))?: | \?P<\w+> | (?!\?) ) )
      | (?P<repeat> [*+?] | \{\d+\} | \{\d*,\d*\} )
      | (?P<byte> \[\^?+\]?+(?:\\.|[^\]\\])*\] | \\x.. | \\[adDfnrsStvwW_\W] | [^\\^$()|] )
      | \\?.""",
    re.VERBOSE | re.DOTALL,
)
_FLAGS = {"i": re.IGNORECASE, "s": re.DOTALL}
_QUANTIFIER_BOUNDS = {"*": "0,", "+": "1,", "?": "0,1"}


class Alternation(NamedTuple):
    """Matches any one of several node sequences."""

    options: list[list["Node"]]


class Repeat(NamedTuple):
    """Matches `node` between `least` and `most` times, with no upper bound if `most` is None."""

    node: "Node"
    least: int
    most: int | None


Node = Alternation | Repeat | frozenset[int]


def parse_pattern(pattern: str) -> Alternation:
    """Parse an ASCII `pattern` into an AST, using `re` to resolve classes and escapes to byte sets."""
    try:
        flags = re.compile(pattern.encode("ascii")).flags
    except re.error as error:
        raise ValueError(f"{pattern} is no regular expression: {error}") from error
    return _parse_group(_TOKEN.finditer(pattern), flags)


def _parse_group(tokens: Iterator[re.Match], flags: int) -> Alternation:
    """Consume and parse `tokens` up to the end of the current group."""
    alternatives = [[]]
    for token in tokens:
        sequence = alternatives[-1]
        if token[0] == ")":
            break
        if token[0] == "|":
            alternatives.append([])
        elif token["group"]:
            flags_on, flags_off = (
                sum({_FLAGS[flag] for flag in token[group_name] or ""})
                for group_name in ("on", "off")
            )
            sequence.append(_parse_group(tokens, (flags | flags_on) & ~flags_off))
        elif token["byte"]:
            matching_bytes = re.findall(token[0].encode(), bytes(range(256)), flags)
            sequence.append(frozenset(b"".join(matching_bytes)))
        elif token["repeat"] and not isinstance(sequence[-1], Repeat):
            bounds = _QUANTIFIER_BOUNDS.get(token[0], token[0][1:-1]).split(",")
            max_count = int(bounds[-1]) if bounds[-1] else None
            sequence[-1] = Repeat(sequence[-1], int(bounds[0] or 0), max_count)
        elif not token["flags"]:
            raise ValueError(
                f"A finite automaton is not built for {token.string[token.start():]}"
            )
    return Alternation(alternatives)
