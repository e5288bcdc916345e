"""URL filtering that propagates blocks to all aliases of a blocked page.

Redirects and canonical links form a graph of normalized URLs. Alias groups are the connected
components of that graph, computed using only joins and aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import urls
from cohortloom.llm.columns import ascii_lower, text_or_empty
from cohortloom.llm.frames import (
    NARROW_BYTES,
    Materializer,
    join_lookup,
    scratch_tables,
)
from cohortloom.operators.skew import find_hot_keys, salted_join
from cohortloom.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# A host that starts with one of these labels is treated as an alias of the host without it.
MIRROR_LABELS = ("www", "m")


def build_rule_table(
    spark: SparkSession, allow: Sequence[str], block: Sequence[str]
) -> DataFrame:
    """The table (host, path, verdict) of a few rules that are written like `example.com/en/`."""
    rows = [
        [host, slash + rest, verdict]
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for host, slash, rest in (rule.partition("/") for rule in rules)
    ]
    exploded = spark.range(1).select(
        F.explode(F.lit(rows).cast("array<array<string>>")).alias("row")
    )
    return exploded.select(*(F.col("row")[i] for i in range(3))).toDF(
        "host", "path", "verdict"
    )


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirror_labels: Sequence[str] = MIRROR_LABELS,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and alias_group for `pages` (page_id, url, html).

    Each row of `rules` (host, path, verdict) matches its host and all subdomains by path prefix.
    The longest match wins, with ties going to allow. A page with no matching rule is blocked if a
    rule blocks any of its aliases, crawled or not, and is allowed otherwise. An explicitly allowed
    page therefore stays allowed regardless of its aliases, but does not unblock them.

    Aliasing is symmetric and transitive, and is derived from canonical links, meta refresh tags,
    `mirror_labels` and the crawler's `redirects` (url, target). `alias_group` is the smallest
    normalized URL in the group. A URL that is null or lacks `://` is allowed, with an empty host
    and path and no group. Null html yields no links. Duplicate rows and null ids are evaluated
    like any other row, extra columns are ignored, and empty input produces empty output.
    """
    url = F.col("url").cast("string")
    mirror_targets = F.array(urls.strip_mirror_label(url, mirror_labels))
    targets = F.concat(
        urls.extract_declared_aliases(url, text_or_empty("html")), mirror_targets
    )
    targets = F.array_remove(targets, url).alias("targets")
    with scratch_tables(pages.sparkSession) as store:
        crawled = store(pages.select("page_id", url.alias("url"), targets))
        links = crawled.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select("url", "target"))
        all_urls = crawled.select("url").union(
            links.select(F.explode(F.array("url", "target")))
        )
        rule_matches = store(_apply_rules(all_urls.dropna().distinct(), rules))

        endpoints = (urls.address(F.col(col_name)) for col_name in ("url", "target"))
        groups = find_alias_groups(links.select(*endpoints), store).toDF(
            "address", "alias_group"
        )
        grouped = salted_join(rule_matches, groups, "address", "left")
        grouped = store(
            grouped.withColumn("alias_group", F.coalesce("alias_group", "address"))
        )

        blocked_groups = grouped.filter(F.col("ruling") == BLOCK).select(
            "alias_group", "ruling"
        )
        blocked_groups = blocked_groups.distinct().toDF("alias_group", "inherited")
        verdicts = salted_join(grouped, blocked_groups, "alias_group", "left")
        result = salted_join(crawled.drop("targets"), verdicts, "url", "left").select(
            "page_id",
            urls.host(url).alias("host"),
            urls.path(url).alias("path"),
            "rule",
            F.coalesce("ruling", "inherited", F.lit(ALLOW)).alias("verdict"),
            "alias_group",
        )
        return materialize(result)


def find_alias_groups(links: DataFrame, store: Materializer) -> DataFrame:
    """Label each `node` of the edge list `links` with `group`, the smallest node in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each round, every node picks
    the lowest-hashing node among itself and its neighbours as its representative. Contracting the
    resulting clusters shrinks the graph by a constant factor, so even a chain needs only O(log n)
    rounds. To handle skew, high-degree nodes are aggregated before each shuffle and salted in each
    join.
    """

    def symmetrize_edges(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("node", "other").filter(F.col("node") != F.col("other"))
        reverse_edge = F.struct(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        return store(
            pairs.select(
                F.inline(F.array(F.struct("node", "other"), reverse_edge))
            ).distinct()
        )

    edges, levels = symmetrize_edges(links), []
    while not levels or not edges.isEmpty():
        priorities = (
            F.struct(
                F.xxhash64(F.lit(len(levels)), col_name).alias("lot"),
                F.col(col_name).alias("node"),
            )
            for col_name in ("node", "other")
        )
        representatives = store(
            edges.groupBy("node").agg(F.min(F.least(*priorities)).node.alias("group"))
        )
        levels.append(representatives)
        hot_nodes = find_hot_keys(edges, "node")
        half_contracted = salted_join(
            edges, representatives, "node", hot=hot_nodes
        ).select("other", "group")
        half_contracted = half_contracted.toDF("node", "other_group")
        contracted = salted_join(
            half_contracted, representatives, "node", hot=hot_nodes
        )
        edges = symmetrize_edges(contracted.select("group", "other_group"))

    groups = levels.pop()
    for level in reversed(levels):
        merged = salted_join(level, groups.toDF("group", "merged"), "group", "left")
        groups = store(
            merged.select("node", F.coalesce("merged", "group").alias("group"))
        )
    min_nodes = groups.groupBy("group").agg(F.min("node").alias("least"))
    return salted_join(groups, min_nodes, "group").select(
        "node", F.col("least").alias("group")
    )


def _apply_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each url with its address, best matching `rule` and `ruling` (null if unmatched).

    Every url is joined on each suffix of its host, so a suffix like `com` is a hot key.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("rule_host"),
        text_or_empty("path").alias("rule_path"),
        F.col("verdict").alias("ruling"),
    )
    url = F.col("url")
    rule = F.concat("rule_host", "rule_path")
    rule_stats = (
        F.max(F.size(F.split("rule_host", r"\."))),
        F.sum(F.octet_length(rule)),
        F.count("*"),
    )
    max_labels, rule_bytes, rule_count = (
        value or 1 for value in rules.agg(*rule_stats).first()
    )
    suffixes = (
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    domains = distinct_urls.withColumn("host", urls.host(url))
    domains = domains.select(
        url, F.explode(F.array_distinct(F.array(*suffixes))).alias("domain")
    )

    domain = F.col("domain")
    rule_host = F.col("rule_host")
    join_condition = (domain == rule_host) & urls.path(url).startswith(
        F.col("rule_path")
    )
    precedence = F.struct(
        F.length(rule), F.col("ruling") == ALLOW, rule.alias("rule"), "ruling"
    )
    lookup_size = rule_count + rule_bytes // NARROW_BYTES
    matches = join_lookup(
        domains, rules, join_condition, (domain, rule_host), "left", lookup_size
    )
    best_matches = matches.groupBy(url).agg(F.max(precedence).alias("best"))
    return best_matches.select(
        url, urls.address(url).alias("address"), "best.rule", "best.ruling"
    )
