"""Column expressions for parsing and normalizing URLs and extracting a page's aliases."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.llm.columns import WHITE_SPACE, ascii_lower, let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters identify the traffic source and do not affect the page content.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|gclid|fbclid|msclkid)="

# Comments and scripts are matched too, so that tags inside them are skipped.
_LINK_META_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^<link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH_PATTERN = (
    r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
)


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if `url` has no `://`."""
    return _part(url, 2)


def address(url: Column) -> Column:
    """Normalize `url`: strip scheme, default port, trailing slash, tracking params and fragment.

    URLs with the same normalized address are treated as one page. Returns null if there is no host.
    """
    query_params = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    normalized_host = F.regexp_replace(host(url), r":(80|443)\z", "")
    host_and_path = F.concat(normalized_host, F.regexp_replace(path(url), r"/\z", ""))
    query = F.nullif(F.array_join(query_params, "&"), F.lit(""))
    return F.when(_part(url, 1) != "", F.concat_ws("?", host_and_path, query))


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract the page's canonical link and meta refresh targets as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        link = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(F.btrim(link, F.lit(WHITE_SPACE)), F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(
        F.regexp_extract_all(html, F.lit(_LINK_META_TAG_PATTERN), 1), ""
    )
    links = F.array_remove(F.transform(tags, extract_target), "")
    return F.transform(links, lambda link: resolve_url(url, link))


def strip_mirror_label(url: Column, labels: Sequence[str]) -> Column:
    """Strip the first host label if it is in `labels`, unless only one label would remain."""
    if not labels:
        return url
    label_pattern = "|".join(map(re.escape, labels))
    return F.regexp_replace(
        url, rf"(?i)^([^/]*://)(?:{label_pattern})\.(?=[^./?#]+\.)", "$1"
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` and return the absolute URL."""
    scheme = F.regexp_extract(base, r"^([^/]*:)//", 1)
    base_dir = F.regexp_extract(path(base), r"(?s)^/(.*/)?", 1)
    absolute_path = (
        F.when(link.startswith("/"), link)
        .when(link.startswith("?"), F.concat(path(base), link))
        .otherwise(F.concat(F.lit("/"), base_dir, link))
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("#"), base)
        .when(link.startswith("//"), F.concat(scheme, link))
        .otherwise(
            F.concat(
                scheme,
                F.lit("//"),
                host(base),
                let(absolute_path, _remove_dot_segments),
            )
        )
    )


def _part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _remove_dot_segments(rooted: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(F.regexp_extract(rooted, r"^/?([^?#]*)", 1), "/")
    return F.concat(
        F.aggregate(segments, F.lit(""), apply_segment),
        F.regexp_extract(rooted, r"[?#].*", 0),
    )
