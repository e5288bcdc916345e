"""Encode an HTML element's tag and attributes as a bitmask describing its role in the page."""

import re
from functools import lru_cache

# Tags grouped by their role in the page.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "box": "div section center",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "inset": "blockquote pre figure figcaption",
    "margin": "nav menu aside footer dialog",
    "header": "header",
    "form": "form fieldset",
    "control": "button label legend select option",
}

# Common keywords in class, id and role attributes, grouped by the page component they indicate.
NAME_GROUPS = {
    "content": "article content entry main post story text body prose blog",
    "title": "title headline heading lead intro",
    "header": "header head masthead top topbar logo brand banner",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager links skip",
    "sidebar": "sidebar side aside widget widgets rail complementary secondary",
    "related": "related recommended popular trending teaser teasers more share sharing social tags",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer",
    "form": "newsletter subscribe signup login search form",
    "comments": "comment comments reply replies respond responses discussion feedback reader",
    "footer": "footer foot bottom copyright legal colophon contentinfo imprint",
}

# Keywords that are also ordinary topics, so they can appear in the anchor ids of article content.
TOPIC_WORDS = frozenset(
    """advertising alert bottom complementary consent cookies copyright dialog discussion feedback
    form legal links login menu more navigation popular rail reader recommended related responses
    search secondary share sharing side social tags trending""".split()
)

TAG_BITS = {
    tag: 1 << bit
    for bit, tags in enumerate(TAG_GROUPS.values())
    for tag in tags.split()
}
NAME_BITS = {
    word: 1 << bit
    for bit, words in enumerate(NAME_GROUPS.values(), len(TAG_GROUPS))
    for word in words.split()
}

# MARGINAL means the markup indicates boilerplate; TOPICAL means a keyword may just be a topic.
HIDDEN, NAMED, INLINE, TOPICAL, MARGINAL = (
    1 << len(TAG_GROUPS) + len(NAME_GROUPS) + offset for offset in range(5)
)
FLAG_COUNT = MARGINAL.bit_length()

_BOILERPLATE_NAME_MASK = sum(
    NAME_BITS[word]
    for word in "nav sidebar related ad notice newsletter comment footer".split()
)
_BOILERPLATE_MASK = (
    HIDDEN | TAG_BITS["nav"] | TAG_BITS["button"] | _BOILERPLATE_NAME_MASK
)

_NAME_ATTR_PATTERN = re.compile(
    r"""(?i)\b(class|id|role|itemprop|label)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(r"""(?i)display\s*:\s*none|aria-hidden\s*=\s*["']?true""")
_ATTR_VALUE_PATTERN = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")


@lru_cache(maxsize=1 << 12)
def marks_of(tag: str, attributes: str, is_inline: bool = False) -> int:
    """Return a bitmask of the element's tag group, matched keyword groups and the flags above.

    The id of a heading or section is usually an anchor derived from its title, and the class of an
    inline element often describes its subject. A topic word in either place sets TOPICAL instead
    of the bit for a boilerplate keyword group.
    """
    flags = TAG_BITS.get(tag, 0) | INLINE * is_inline
    if (
        _HIDDEN_PATTERN.search(attributes)
        or "hidden" in _ATTR_VALUE_PATTERN.sub(" ", attributes).lower().split()
    ):
        flags |= HIDDEN
    is_heading = flags & (TAG_BITS["h1"] | TAG_BITS["h2"])
    for attribute, value in _NAME_ATTR_PATTERN.findall(attributes):
        flags |= HIDDEN * ("hidden" in value.strip("\"'").split())
        is_anchor = attribute.lower() == "id" and (
            is_heading or "section" in tag + attributes
        )
        for word in map(str.lower, _WORD_PATTERN.findall(value)):
            bit = NAME_BITS.get(word, 0)
            is_topic = (is_anchor or is_inline) and (word in TOPIC_WORDS or is_heading)
            flags |= NAMED | (
                TOPICAL if is_topic and bit & _BOILERPLATE_NAME_MASK else bit
            )
    return flags | (MARGINAL if flags & _BOILERPLATE_MASK else 0)
