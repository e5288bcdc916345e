"""Tests for main-text extraction. All pages and reader comments are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from cohortloom.llm import jobs
from cohortloom.llm.extraction import extractor
from cohortloom.llm.extraction.boosting import fit_boosted_trees
from cohortloom.llm.extraction.dom import Forest
from cohortloom.llm.extraction.features import Tree
from cohortloom.llm.extraction.layouts import compose_page
from cohortloom.llm.frames import read_input
from tests.llm.support import PAGE_SCHEMA, listed, generate_words, table

FIRST, SECOND, REMARK = (" ".join(generate_words(seed, 60)) + "." for seed in range(3))
MENU_HTML = "<ul>" + '<li><a href="/">Elsewhere</a>' * 5 + "</ul>"
ARTICLE_TEXT = f"Fish & chips\n{FIRST}\nA heading\n{SECOND}"

PAGE_LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article><h1>Fish &amp; chips</h1>
    <p>{FIRST}<div class="ad-slot">Buy this now.</div><h2>A
    <em>head</em>ing</h2><p>{SECOND}</p></article><section id="comments"><p>{REMARK}</section>
    <form><label>Your name</label></form></main><aside><p>{REMARK}</aside><footer>Imprint""",
    f"""<div class="cookieBanner">We use cookies.<button>OK</button></div><div id=menu>{MENU_HTML}</div>
    <div class="entry"><h1>Fish &#38; chips</h1><p>{FIRST}</p>
    <h3>A heading</h3><p>{SECOND}</p></div>
    <div class="comment"><p>{REMARK}</p></div><div class="comment"><p>{REMARK}</p></div>""",
    f"""<div class=a>{MENU_HTML}</div><div class=b><div class=c><h1>Fish & chips</h1><p>{FIRST}</p>
    <h2>A heading</h2><p>{SECOND}</p></div><div class=d>{MENU_HTML}</div></div>
    <div class=e>Imprint</div>""",
]

# Pairs of (markup inserted into an article, lines expected to be extracted from it).
HTML_INSERT_CASES = [
    *(
        (
            f'<section id="{anchor}"><h2>A heading</h2><p>{REMARK}</section>',
            ["A heading", REMARK],
        )
        for anchor in ("discussion", "legal-background", "related-work")
    ),
    ('<h2 id="social-impact">Social impact</h2>', ["Social impact"]),
    (
        '<p><a href="/report">The full report of the board</a></p>',
        ["The full report of the board"],
    ),
    (
        '<ul><li><a href="/1">A first study of fish</a><li><a href="/2">Chips revisited</a></ul>',
        ["A first study of fish", "Chips revisited"],
    ),
    ('<span class="advert">Buy this now, at half the price.</span>', []),
    ('<ins class="adsbygoogle ad"><span>Buy</span> this <div>now.</div></ins>', []),
    (
        '<span class="cookie-notice">We use <span>cookies</span> on this site.</span>',
        [],
    ),
    ("<span hidden>Not for the reader.</span>", []),
    (f'<section id="comments"><h2>Comments</h2><p>{REMARK}</section>', []),
    (f'<div class="related">{MENU_HTML}</div>', []),
    ("<svg><svg><text>a</text></svg><text>A label</text></svg>", []),
    (
        "<p>It was <relative-time>today</relative-time> at noon.",
        ["It was today at noon."],
    ),
    ('<p>It was <span class="ad">Buy now!</span> a fine day.', ["It was a fine day."]),
    (
        '<p>It was a <span class="legal-term">tort</span>, they said.',
        ["It was a tort, they said."],
    ),
    ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
]


@pytest.fixture(scope="module")
def model(spark):
    return extractor.train_extractor(extractor.generate_synthetic_pages(spark))


def extract_text_blocks(markup: str) -> list[str]:
    return Forest().add_page(markup).text(lambda leaf: True).split("\n")


def test_precision_and_recall_on_held_out_layouts(model):
    pages, expected_texts = zip(*map(compose_page, range(10_000, 10_400)))
    char_counts = np.zeros(3)
    for actual, expected in zip(extractor.main_texts(pages, model), expected_texts):
        actual, expected = set(actual.split("\n")), set(expected.split("\n"))
        char_counts += [
            sum(map(len, blocks)) for blocks in (actual & expected, actual, expected)
        ]
    assert min(char_counts[0] / char_counts[1:]) > 0.98


@pytest.mark.parametrize(("markup", "kept"), HTML_INSERT_CASES)
def test_classifies_element_between_article_paragraphs(model, markup, kept):
    article = f"<article><h1>Title</h1><p>{FIRST}</p>{markup}<p>{SECOND}</p></article>"
    full_page = f"<body><nav>{MENU_HTML}</nav><div class=ad>Buy.</div>{article}<footer>Imprint</footer>"
    expected = "\n".join(["Title", FIRST, *kept, SECOND])
    assert extractor.main_texts([article, full_page], model) == [expected] * 2


def test_reuses_saved_model(spark, sample, model, tmp_path, monkeypatch):
    model_path = f"{tmp_path}/model.json"
    monkeypatch.setattr(extractor, "train_extractor", lambda pages: model)
    first_result = listed(jobs.main_texts(spark, sample, model_path))
    monkeypatch.delattr(extractor, "train_extractor")
    assert listed(jobs.main_texts(spark, sample, model_path)) == first_result


def test_extracts_articles_from_sample_pages(spark, sample, model):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_input(spark, sample, "pages")
    expected = [
        (row.page_id, row.url, extract_article_text(row.html))
        for row in pages.collect()
    ]
    assert listed(extractor.extract_main_text(pages, model)) == listed(expected)


def test_handwritten_layouts_and_edge_case_rows(spark, model):
    long_page = "<article>" + f"<p>{FIRST}" * 5_000
    cases = [(layout, ARTICLE_TEXT) for layout in PAGE_LAYOUTS]
    cases += [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}", ""),
        ("<div>" * 3_000 + FIRST, FIRST),
    ]
    cases += [(long_page, "\n".join([FIRST] * 5_000))]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = table(
        spark,
        [(page_id, None, case[0]) for page_id, case in cases_with_ids],
        PAGE_SCHEMA,
    )
    expected = [(page_id, None, case[1]) for page_id, case in cases_with_ids]
    assert listed(extractor.extract_main_text(pages, model)) == listed(expected)
    assert extractor.extract_main_text(table(spark, [], PAGE_SCHEMA), model).isEmpty()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a <b>b</B>c<br>d</div></p>e", ["a bc", "d", "e"]),
        ("<script>'</p>'</script>a<style>p{}</STYLE ><!-- <p>x -->b<!-- c", ["ab"]),
        (
            "<p title='a>b' x=it's>1 < 2 &lt;p&gt; &amp;amp; &#x1F600;",
            ["1 < 2 <p> &amp; 😀"],
        ),
        ("<title>t</title><svg/>a&nbsp;\n b<script>c", ["a b"]),
        ("&#" + "9" * 5_000 + ";&#065;<p", ["�A"]),
    ],
)
def test_parses_malformed_html(markup, blocks):
    assert extract_text_blocks(markup) == blocks


def test_subtree_selection_matches_brute_force():
    forest = Forest()
    forest.add_page("<div><p>a</p><ul><li>b<li>c</ul></div>d")
    tree = Tree(forest)
    masks = np.array(list(product([False, True], repeat=len(tree.parent))))
    valid_masks = masks[(masks <= masks[:, tree.parent]).all(axis=1)]
    for scores in np.random.default_rng(0).normal(size=(50, len(tree.parent))):
        best_mask = valid_masks[(valid_masks @ scores).argmax()]
        assert (
            extractor.select_best_subtree(tree, scores).tolist() == best_mask.tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6_000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0)
    model = fit_boosted_trees(
        features[:, :5_000].copy(), labels[:5_000], trees=30, depth=3
    )
    assert (
        np.mean((model.log_odds(features[:, 5_000:].copy()) > 0) == labels[5_000:])
        > 0.96
    )
