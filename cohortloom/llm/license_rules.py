"""Sentence patterns for license notices, and the rules that map sequences of them to licenses.

Patterns expect normalized text: lowercase, American spelling, and all punctuation replaced by
single spaces, except for the period within a version number.
"""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A known sentence or fragment. Its identifier may reference capture groups, as in `gpl-$1`.

    An identifier that starts with `#` is a grammar token. One that starts with `@` is a license
    name, which counts only if `CLAUSE_REWRITES` marks it as granted.
    """

    identifier: str
    pattern: str


class ClauseRewrite(NamedTuple):
    """A regex substitution within one sentence, where identifiers appear as uppercase tokens."""

    pattern: str
    replacement: str


class LicenseRule(NamedTuple):
    """A license, detected when sentence identifiers match the patterns in `sequence` in order."""

    license: str
    sequence: tuple[str, ...]


# Prefilter that every known sentence matches before normalization. The fragments "2 or later", "2+"
# and "c 2020" are common outside notices, so they count only in a sentence that contains a cue.
CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|©|\(c\)|rights|distribut|permission|warrant|domain|software|endorse"
    r"|under(?![a-z])|governed|subject|advertising|altered|later[^a-z]+version"
    r"|cc[^a-z]*(?:by|0|zero)|commons"
)

_VERSION = r"(?: license)?(?: version| ?v)? ?"
_OR_LATER = "or (?:at your option )?(?:any later version|later)"
_BY_FOUNDATION = r"(?: as published by the free software foundation)?(?: either)?"

# Maps each GNU license's short name to a pattern for its long name.
_GNU_LICENSES = {
    "gpl": "general public license",
    "lgpl": "(?:lesser|library) general public license",
    "agpl": "affero general public license",
}

# The conditions that a Creative Commons license adds to attribution, and their combinations.
_CC_TERMS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": r"no ?deriv\w*(?: works)?",
}
_CC_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))


def _gnu_name_patterns(
    short_name: str, long_name: str
) -> tuple[SentencePattern, SentencePattern]:
    """Build patterns for a GNU license name with a leading version and an optional trailing one."""
    name = rf"(?:gnu )?(?:{long_name}(?: {short_name})?|{short_name})"
    version = r"(2\.1|[123])(?:\.0)?"
    return (
        SentencePattern(
            f"@{short_name}-$1$2",
            rf"(?:version |v){version}( {_OR_LATER})? of the {name}(?! \d\b)",
        ),
        SentencePattern(
            f"@{short_name}-$1", rf"{name}{_BY_FOUNDATION}(?:{_VERSION}{version})?"
        ),
    )


def _creative_commons_pattern(terms: tuple[str, ...]) -> SentencePattern:
    required_terms = "".join(f" (?:{term}|{_CC_TERMS[term]})" for term in terms)
    any_term = "|".join([*_CC_TERMS, *_CC_TERMS.values()])
    name = rf"(?:cc|creative commons) (?:by|attribution){required_terms}(?! (?:{any_term})\b)"
    return SentencePattern(
        "-".join(["@cc-by", *terms, "$1"]), rf"{name}(?:{_VERSION}(\d\.\d))?"
    )


# Phrases from the public license texts and standard notices. Each consumes the words it matches.
SENTENCE_PATTERNS = (
    SentencePattern(
        "mit_grant",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "mit_notice",
        "copyright notice and this permission notice shall be included in all",
    ),
    SentencePattern(
        "isc_grant",
        r"permission to use copy modify and(?: or)? distribute this software"
        " for any purpose with or without fee",
    ),
    SentencePattern("bsd_grant", "redistribution and use in source and binary forms"),
    SentencePattern("bsd_source", "redistributions of source code must retain"),
    SentencePattern("bsd_binary", "redistributions in binary form must reproduce"),
    SentencePattern(
        "bsd_advertising",
        "all advertising materials mentioning features or use of this",
    ),
    SentencePattern(
        "bsd_endorse",
        "be used to endorse or promote products derived from this software",
    ),
    SentencePattern(
        "zlib_grant",
        "permission is granted to anyone to use this software for any purpose",
    ),
    SentencePattern(
        "zlib_origin", "the origin of this software must not be misrepresented"
    ),
    SentencePattern("zlib_altered", "altered source versions must be plainly marked"),
    SentencePattern(
        "as_is", r"(?:software is provided|distributed on an)(?: \w+){0,8} as is"
    ),
    SentencePattern(
        "no_warranty", "in the hope that it will be useful but without any warranty"
    ),
    SentencePattern("copyright", r"(?:copyright|^c) (?:c )?(?:19|20)\d\d"),
    SentencePattern("rights_reserved", "all rights reserved"),
    SentencePattern(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    SentencePattern(
        "public_domain",
        r"(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    SentencePattern("@mit", "mit|expat"),
    SentencePattern("@isc", "isc"),
    SentencePattern("@bsd-$1$2", "(?:([234]) clause )?bsd(?: ([234]) clause)?"),
    SentencePattern(
        "@apache-$1", rf"apache(?: software)?(?:{_VERSION}(1\.1|2)(?:\.0)?)?"
    ),
    SentencePattern(
        "@mpl-$1", rf"(?:mozilla public(?= license)|mpl)(?:{_VERSION}(1\.1|2)(?:\.0)?)?"
    ),
    SentencePattern(
        "@epl-$1", rf"(?:eclipse public(?= license)|epl)(?:{_VERSION}([12])(?:\.0)?)?"
    ),
    SentencePattern("@boost", rf"boost software license(?:{_VERSION}1\.0)?|bsl 1\.0"),
    SentencePattern(
        "@cc0", r"(?:creative commons )?(?:(?:cc0|cc zero)(?: 1\.0)?|zero v1\.0)"
    ),
    SentencePattern("@unlicense", "unlicense"),
    *(
        pattern
        for short_name in reversed(_GNU_LICENSES)
        for pattern in _gnu_name_patterns(short_name, _GNU_LICENSES[short_name])
    ),
    *map(_creative_commons_pattern, _CC_VARIANTS),
    SentencePattern(
        "or_later", r"or (?:at your option )?any later version|(?<=\d )or later"
    ),
    SentencePattern(
        "#licensed", "(?:re)?licensed under|spdx license identifier|^license"
    ),
    SentencePattern(
        "#under",
        "(?:released|distributed|available|published|provided|modify it|redistribute it) under",
    ),
    SentencePattern("#subject", "governed by|subject to"),
    SentencePattern(
        "#not",
        r"not(?! only)|never|no longer|neither|nor|none|nothing|cannot|[a-z]+n t",
    ),
    SentencePattern("#and", "and|as well as"),
    SentencePattern("#or", "or"),
)

_GRANT = "#(?:LICENSED|UNDER|SUBJECT)"

# Connecting words that may precede a name in a list of licenses.
_CONNECTOR = (
    r"(?: (?:#AND|#OR|OR_LATER|the|an?|either|both|under|terms|conditions|of|licenses?|only|at"
    r"|your|option|choice|following|international|with(?: [a-z]+){1,3} exception(?: \d\.\d)?))*"
)

# License names that, without a version, could also refer to an organization.
_UNVERSIONED_LICENSE = r"@(?:MIT|ISC|BSD-|APACHE-|MPL-|EPL-)(?!\S)"

# The months in which the dated licenses were published.
_MONTH = "(?:january|february|june|november)"

CLAUSE_REWRITES = (
    # A negation a few words before a grant cancels the grant and every license it lists.
    ClauseRewrite(
        r"#NOT(?: (?!but |except |unless |it |is )[a-z]+){0,4}"
        rf"(?: is)? (?:{_GRANT}(?:{_CONNECTOR} @\S+)*|PUBLIC_DOMAIN)|#NOT(?:{_CONNECTOR} @\S+)+",
        "#REFUSED",
    ),
    # Ignore references to organizations, as in "subject to MIT" or "released under MIT supervision".
    ClauseRewrite(
        rf"(?:#SUBJECT{_CONNECTOR} {_UNVERSIONED_LICENSE}|#UNDER{_CONNECTOR} {_UNVERSIONED_LICENSE}(?= [a-z]))(?!.* licens)",
        "#OTHER",
    ),
    # A grant applies to every license in the list that follows it.
    ClauseRewrite(rf"((?:{_GRANT}|(?!^)\G){_CONNECTOR}) @(\S+)", "$1 $2"),
    # Attribution lines and the dated title of a license text count without an explicit grant.
    ClauseRewrite(r"@(CC-BY-\S+|CC0$)", "$1"),
    ClauseRewrite(rf"@(\S+\d)(?=(?: \d\d?)? {_MONTH} \d{{4}})", "$1"),
    ClauseRewrite(r"^@((?:MPL|EPL)-\S+)$", "$1"),
    # Drop "or later" after a license that is not granted, so it cannot attach to one that is.
    ClauseRewrite(r"(?:#REFUSED|@\S+)(?: [a-z]+)* OR_LATER", "#OTHER"),
)


def _build_versioned_rules(
    name: str, suffix: str = "", *trailing_patterns: str
) -> tuple[LicenseRule, ...]:
    """Build rules for the identifier `name-<version>`, whose version may omit the `.0`."""
    id_prefix = name.lower()
    return (
        LicenseRule(
            f"{name}-$1{suffix}", (rf"{id_prefix}-(\d\.\d)", *trailing_patterns)
        ),
        LicenseRule(f"{name}-$1.0{suffix}", (rf"{id_prefix}-(\d)", *trailing_patterns)),
    )


_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_FAMILIES = (
    *(short_name.upper() for short_name in _GNU_LICENSES),
    *("-".join(["CC-BY", *terms]).upper() for terms in _CC_VARIANTS),
    "Apache",
    "MPL",
    "EPL",
)

# Each rule consumes the sentences it matches, so longer sequences must precede their prefixes.
# Licenses are reported by SPDX identifier, or by family name when no version is stated.
RULES = (
    LicenseRule("BSD-4-Clause", (*_BSD, "bsd_advertising", "bsd_endorse")),
    LicenseRule("BSD-3-Clause", (*_BSD, "bsd_endorse")),
    LicenseRule("BSD-2-Clause", _BSD),
    LicenseRule("BSD-$1-Clause", (r"bsd-(\d)",)),
    LicenseRule("MIT", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", ("mit_grant", "as_is")),
    LicenseRule("MIT", ("mit",)),
    LicenseRule("ISC", ("isc_grant|isc",)),
    LicenseRule("Zlib", ("zlib_grant", "zlib_origin", "zlib_altered")),
    *(
        rule
        for short_name in _GNU_LICENSES
        for rule in _build_versioned_rules(short_name.upper(), "-or-later", "or_later")
    ),
    *(rule for family in _FAMILIES for rule in _build_versioned_rules(family)),
    *(LicenseRule(family, (f"{family.lower()}-",)) for family in (*_FAMILIES, "BSD")),
    LicenseRule("BSL-1.0", ("boost",)),
    LicenseRule("CC0-1.0", ("cc0",)),
    LicenseRule("Unlicense", ("unlicense",)),
    LicenseRule("Public-Domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", ("rights_reserved",)),
)

# Reuse categories, strictest first, each with a pattern that matches its license names.
# "All rights reserved" comes last because many notices include it and then grant a license.
CATEGORIES = {
    "restricted": r"-N[CD]\b",
    "copyleft": r"GPL|^[ME]PL|-SA\b",
    "permissive": r"^(MIT|BSD|ISC|Zlib|Apache|BSL|CC-BY)",
    "public_domain": r"^(CC0|Unlicense|Public-Domain)",
    "proprietary": r"^All-Rights-Reserved",
}
