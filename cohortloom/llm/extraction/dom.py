"""Parse HTML, including malformed markup, into a tree of block elements with text leaves."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

from cohortloom.llm.extraction.markup import INLINE, MARGINAL, TOPICAL, marks_of

ROOT, TEXT = "#root", "#text"

# Elements that start a new text block. Custom elements also do, unless they are inside one.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol
    option p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_TEXT_CONTAINER_TAGS = _HEADING_TAGS | frozenset(
    "caption dd dt figcaption li p pre summary td th".split()
)

# Void and document-level elements, whose attributes do not help distinguish one text from another.
_IGNORED_TAGS = frozenset(
    "area body col embed head html img input link meta source track wbr".split()
)

# Elements with no readable text that can be nested inside themselves.
_NESTABLE_TAGS = frozenset({"svg", "template"})

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_TOKEN = re.compile(
    r"""([^<]+|<(?![a-z/!?]))
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</\2\s*>|\Z))
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Used to truncate numeric character references too long to be a code point or to pass to `unescape`.
_OVERLONG_CHAR_REF = re.compile(r"&#0*+(\d{0,8})\d*")

# A text block as a list of (leaf index, text fragment) pairs.
Block = list[tuple[int, str]]


@dataclass
class Page:
    """A parsed page: its node indices and its text blocks in document order."""

    nodes: range
    blocks: list[Block]

    def text(self, is_selected: Callable[[int], bool]) -> str:
        """Return the text of the selected leaves, with one block per line."""
        lines = (
            get_block_text([fragment for fragment in block if is_selected(fragment[0])])
            for block in self.blocks
        )
        return "\n".join(filter(None, lines))


@dataclass
class Forest:
    """The nodes of multiple pages as parallel lists, ordered by page with parents before children.

    A page's root is its own parent. `content` holds an element's attributes or a leaf's text, and
    `linked` holds the length of the link text. An inline element becomes a node only if its `marks`
    flags distinguish it, in which case the surrounding text remains a single leaf.
    """

    tag: list[str] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    content: list[str] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add_page(self, html: str) -> Page:
        """Parse one page and append its nodes to the forest."""
        first_node, parser = len(self.tag), _Parser(self)
        for text, _, slash, tag_name, attributes in _TOKEN.findall(html):
            if text:
                parser.read(text)
            elif tag_name:
                (parser.end if slash else parser.start)(tag_name.lower(), attributes)
        parser.end_block()
        return Page(range(first_node, len(self.tag)), parser.blocks)

    def add(
        self, tag: str, parent: int, content: str = "", flags: int = 0, linked: int = 0
    ) -> int:
        """Append a node and return its index."""
        self.depth.append(0 if tag == ROOT else self.depth[parent] + 1)
        self.tag.append(tag)
        self.parent.append(parent)
        self.content.append(content)
        self.marks.append(flags)
        self.linked.append(linked)
        return len(self.tag) - 1


def get_block_text(block: Block) -> str:
    """Return the text of a block with whitespace collapsed to single spaces."""
    return " ".join("".join(text for _, text in block).split())


class _Parser:
    """Incremental parser that adds one page's tokens to a forest."""

    def __init__(self, forest: Forest):
        self.blocks: list[Block] = []
        self._forest = forest
        self._path = [forest.add(ROOT, len(forest.tag))]
        self._block_path = list(self._path)
        self._open = Counter()
        self._pieces, self._linked = [], Counter()
        self._in_link = False
        self._in_code = False
        self._unseen = 0

    def read(self, text: str) -> None:
        if not self._unseen and (self._pieces or not text.isspace()):
            text = _unescape_html(text) if "&" in text else text
            self._pieces.append((self._path[-1], text))
            if self._in_link:
                self._linked[self._path[-1]] += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _NESTABLE_TAGS:
            self._unseen += not attributes.endswith("/")
        elif self._unseen or tag in _IGNORED_TAGS:
            return
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif (
            tag in BLOCK_TAGS
            or "-" in tag
            and not (self._pieces or self._holder() in _TEXT_CONTAINER_TAGS)
        ):
            self.end_block()
            while self._holder() == "p" or self._holder() in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._enter(tag, attributes, marks_of(tag, attributes))
        else:
            self._in_link = (
                "href" in attributes.lower() if tag == "a" else self._in_link
            )
            self._in_code |= tag == "code"
            # Ignore attributes inside code, since syntax highlighters use classes such as "comment".
            is_plain = self._in_code or self._open["pre"] or attributes.endswith('"/')
            flags = INLINE if is_plain else marks_of(tag, attributes, True)
            # A nested element with the same tag needs a node, or its end tag would close the outer one.
            if flags & (MARGINAL | TOPICAL) or self._open[tag]:
                self._enter(tag, attributes, flags)

    def end(self, tag: str, _: str) -> None:
        if self._unseen:
            self._unseen -= tag in _NESTABLE_TAGS
            return
        self._in_link &= tag != "a"
        self._in_code &= tag != "code"
        if tag in BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
        while self._open[tag] and self._close() != tag:
            pass

    def end_block(self) -> None:
        """Flush the buffered text as a block, adding one leaf per element that contains text."""
        if not self._pieces:
            return
        fragments_by_parent, leaf_by_parent = {}, {}
        for fragment in self._pieces:
            fragments_by_parent.setdefault(fragment[0], []).append(fragment)
        for parent, fragments in fragments_by_parent.items():
            if text := get_block_text(fragments):
                link_length = min(self._linked[parent], len(text))
                leaf_by_parent[parent] = self._forest.add(
                    TEXT, parent, text, linked=link_length
                )
        self.blocks.append(
            [
                (leaf_by_parent.get(parent, parent), text)
                for parent, text in self._pieces
            ]
        )
        self._pieces = []
        self._linked.clear()

    def _holder(self) -> str:
        return self._forest.tag[self._block_path[-1]]

    def _enter(self, tag: str, attributes: str, flags: int) -> None:
        self._open[tag] += 1
        self._path.append(self._forest.add(tag, self._path[-1], attributes, flags))
        if not flags & INLINE:
            self._block_path.append(self._path[-1])

    def _close(self) -> str:
        if self._path[-1] == self._block_path[-1]:
            self.end_block()
            self._block_path.pop()
        tag = self._forest.tag[self._path.pop()]
        self._open[tag] -= 1
        return tag


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
