from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from cohortloom.llm import frames, urls
from cohortloom.llm.frames import scratch_tables
from cohortloom.llm.jobs import ALLOWED_URLS, BLOCKED_URLS
from cohortloom.llm.url_filter import find_alias_groups, evaluate_urls, build_rule_table
from tests.llm.support import PAGE_SCHEMA, listed, table


def make_canonical_link(target: str) -> str:
    return f'<head><LINK href="{target}" REL=canonical></head>'


def make_meta_refresh(target: str) -> str:
    return f'<meta http-equiv="Refresh" content="0; URL={target}">'


# Each case is (url, html), followed by the expected host, path, rule and verdict.
CASES = [
    (
        "HTTP://A.Example.COM/en/1?x#y",
        "",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", None, "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?u=ftp://a.net/es/", "", "example.com", "", None, "allow"),
    ("http://É.net/es/\n", "", "É.net", "/es/\n", "net/es/", "block"),
    ("http://a.net:80/es/", "", "a.net:80", "/es/", None, "allow"),
    ("http://tie.org/a", "", "tie.org", "/a", "tie.org/", "allow"),
    (None, make_canonical_link("http://a.net/fr/"), "", "", None, "allow"),
    ("example.com/en/", "", "", "", None, "allow"),
    ("", "x" * 2_000_000, "", "", None, "allow"),
    # An allowlisted mirror of a blocked page stays allowed, but does not unblock a third alias.
    (
        "http://www.example.com/en/2",
        "",
        "www.example.com",
        "/en/2",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://c.org/",
        make_canonical_link("https://www.example.com/en/2"),
        "c.org",
        "/",
        None,
        "block",
    ),
    # A chain of links, in both directions, to a blocked page that was never crawled.
    ("http://d.org/a/1", make_meta_refresh("../b/./2"), "d.org", "/a/1", None, "block"),
    (
        "https://d.org/b/2/?utm_x=1",
        make_canonical_link("//e.org/3"),
        "d.org",
        "/b/2/",
        None,
        "block",
    ),
    (
        "http://f.org/4",
        make_canonical_link("http://e.org/3#top"),
        "f.org",
        "/4",
        None,
        "block",
    ),
    ("http://m.f.org/4", "", "m.f.org", "/4", None, "block"),
    ("http://f.org/4?page=2", "", "f.org", "/4", None, "allow"),
    (
        "http://g.org/",
        f"<!--{make_canonical_link('http://a.net/fr/')}-->",
        "g.org",
        "/",
        None,
        "allow",
    ),
    ("http://h.org/", make_canonical_link("/"), "h.org", "/", None, "allow"),
]


def test_rules_take_precedence_and_blocks_propagate_to_aliases(spark):
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages = table(
        spark, [(page_id, *case[:2]) for page_id, case in indexed_cases], PAGE_SCHEMA
    )
    rules = build_rule_table(
        spark, [*ALLOWED_URLS, "tie.org/"], [*BLOCKED_URLS, "tie.org/"]
    )
    redirect_rows = [
        ("http://f.org/4", "http://far.net/es/5"),
        (None, "http://h.org/"),
        ("http://i", None),
    ]
    redirects = table(
        spark, redirect_rows, pa.schema({"url": pa.string(), "target": pa.string()})
    )
    result = evaluate_urls(pages, rules, redirects)
    expected = [(page_id, *case[2:]) for page_id, case in indexed_cases]
    assert listed(result.drop("alias_group")) == listed(expected)
    chain = result.filter("alias_group = 'd.org/a/1'")
    assert listed(chain, "page_id") == [(12,), (13,), (14,), (15,)]


def test_evaluates_skewed_domain_without_broadcasting_rules(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rows = [(n, f"http://h{n}.net/{('es', 'de', 'it')[n % 3]}/") for n in range(6_000)]
    result = evaluate_urls(
        table(spark, rows, PAGE_SCHEMA),
        build_rule_table(spark, ["h0.net/es/"], BLOCKED_URLS),
    )
    expected = [
        ("h0.net/es/", "allow", 1),
        ("net/es/", "block", 1_999),
        (None, "allow", 4_000),
    ]
    assert listed(result.groupBy("rule", "verdict").count()) == listed(expected)


def test_empty_pages_and_rules_return_empty_result(spark):
    assert evaluate_urls(
        table(spark, [], PAGE_SCHEMA), build_rule_table(spark, [], [])
    ).isEmpty()


def test_finds_alias_groups_in_chain_and_star_graphs(spark):
    chain_edges = spark.range(40).select("id", F.col("id") + 1)
    star_edges = spark.range(100, 5_100).select("id", F.lit(9_000))
    with scratch_tables(spark) as store:
        group_sizes = (
            find_alias_groups(chain_edges.union(star_edges), store)
            .groupBy("group")
            .count()
        )
        assert listed(group_sizes) == [(0, 41), (100, 5_001)]


def test_url_resolution_matches_browser_behavior(spark):
    expected = {
        "g": "http://a/b/c/g",
        "../../../g?x=../y": "http://a/g?x=../y",
        "/g/": "http://a/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d?y",
        "#s": "http://a/b/c/d?q",
        "ftp://g/h": "ftp://g/h",
    }
    resolved = (
        urls.resolve_url(F.lit("http://a/b/c/d?q"), F.lit(link)) for link in expected
    )
    assert spark.range(1).select(F.array(*resolved)).first()[0] == list(
        expected.values()
    )


def test_random_redirect_graph_matches_union_find(spark):
    rng = Random(0)
    hosts = ["a.org"] * 12 + ["b.com", "example.com", "www.example.com", "c.net"]
    url_parts = [
        (rng.choice(hosts), f"/{('en', 'es', 'de')[n % 3]}/{n}") for n in range(900)
    ]
    edges = [rng.sample(range(len(url_parts)), 2) for _ in range(400)]
    parents = list(range(len(url_parts)))

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    def get_rule_verdict(host: str, path: str) -> str | None:
        rules = dict.fromkeys(ALLOWED_URLS, "allow") | dict.fromkeys(
            BLOCKED_URLS, "block"
        )
        matching_rules = [rule for rule in rules if f".{rule}" in f".{host}{path}"]
        return rules.get(max(matching_rules, key=len, default=None))

    for src, dst in edges:
        parents[find_root(src)] = find_root(dst)
    blocked_roots = {
        find_root(n)
        for n, parts in enumerate(url_parts)
        if get_rule_verdict(*parts) == "block"
    }
    group_verdicts = [
        "block" if find_root(n) in blocked_roots else "allow" for n in range(700)
    ]
    expected = [
        (n, get_rule_verdict(*url_parts[n]) or verdict)
        for n, verdict in enumerate(group_verdicts)
    ]

    page_urls = [f"http://{host}{path}" for host, path in url_parts]
    pages = table(spark, list(enumerate(page_urls[:700])), PAGE_SCHEMA)
    redirects = spark.createDataFrame(
        [[page_urls[n] for n in e] for e in edges], ["url", "target"]
    )
    result = evaluate_urls(
        pages, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS), redirects, ["m"]
    )
    assert listed(result, "page_id", "verdict") == listed(expected)
    assert result.filter("rule IS NULL AND verdict = 'block'").count() > 50
