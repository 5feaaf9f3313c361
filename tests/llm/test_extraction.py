"""Tests for main-text extraction on synthetic pages that are not in the model's training data."""

import re
from html import unescape
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import jobs
from ratewise.llm.extraction import (
    ExtractorSettings,
    fit_extractor,
    generate_weak_labels,
)
from ratewise.llm.kernels import layouts, main_text
from ratewise.llm.kernels.boosting import BoostedTrees
from ratewise.llm.kernels.dom import DomForest
from ratewise.llm.kernels.node_features import node_features
from tests.llm.corpora import (
    LONG_TEXT,
    assert_columns_preserved,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, html string"
FIRST_PARAGRAPH = "The council agreed on Tuesday to repair the old bridge, which has been closed to lorries since the flood."
SECOND_PARAGRAPH = "Work will begin in March and should take nine months, unless the river rises again in the meantime."
BODY_HTML = f"<h1>Bridge to be mended</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Bridge to be mended\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("News", "Sport", "Weather", "Contact")
)
COMMENT_HTML = "<p>I have crossed that bridge every day for thirty years and I do not believe a word of any of this.</p>"
HTML_FRAGMENTS = (
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<a>",
    "<button>",
    "x",
    "<",
)

PAGES = {
    "semantic": f"""<!doctype html><html><head><title>T</title></head><body>
        <header><h1><a href="/">The Herald</a></h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header>
        <main><article>{BODY_HTML}<aside><p>See also our special report on roads.</p></aside></article>
        <section id="comments"><h2>Replies</h2>{f'<article class="comment">{COMMENT_HTML}</article>' * 9}</section></main>
        <form><label>Your address</label><input><button>Send</button></form><footer><p>© The Herald</p></footer>""",
    "named": f"""<div id="page" class="has-sidebar"><div class="cookieBanner">We use cookies to improve this site.</div>
        <div class="top-menu"><ul>{NAV_LINKS_HTML}</ul></div><div id="content"><div class="post">{BODY_HTML}
        <div class="ad-slot">Buy two ladders and get a third one free, this week only.</div></div>
        <div class="comment-list">{COMMENT_HTML * 3}</div></div><div class="sidebar">{COMMENT_HTML}</div></div>""",
    "unnamed": f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2">{BODY_HTML}</div>
        <div class="x3">{f'<div class="x4"><b>reader</b>{COMMENT_HTML}</div>' * 3}</div><div class="x5">© The Herald</div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{BODY_HTML}<p style='display: none'>Secret.</table>
        <div>© The Herald</div>""",
    "bare": f"<body><nav><ul>{NAV_LINKS_HTML}</ul></nav>{BODY_HTML}<footer>© The Herald</footer></body>",
}

THIRD_PARAGRAPH = "Engineers found that two of the five piers had shifted, and the insurers have agreed to bear half of the cost."
COMMENT_THREAD_HTML = f"<div><b>reader</b>{COMMENT_HTML}</div>" * 3

# Article content whose class or id names resemble boilerplate. Most of these names are not in the training data.
BOILERPLATE_LIKE_CONTENT = (
    f'<section id="discussion"><h2>Discussion</h2><p>{THIRD_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></section>',
    f'<section id="legal-background"><h2>Legal background</h2><p>{THIRD_PARAGRAPH}</p></section>',
    f'<section id="legal-background"><h2>What the law says</h2><p>{THIRD_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></section>',
    f'<div class="section" id="search-and-rescue"><h2>Search and rescue</h2><p>{THIRD_PARAGRAPH}</p></div>',
    f'<h2 id="related-work">Related work</h2><p>{THIRD_PARAGRAPH}</p>',
    f'<h2 id="social-impact">Social impact</h2><p>{THIRD_PARAGRAPH}</p>',
    f'<h3 id="an-ad-hoc-repair">An ad hoc repair</h3><p>{THIRD_PARAGRAPH}</p>',
    f'<h2><span class="mw-headline" id="In_popular_culture">In popular culture</span></h2><p>{THIRD_PARAGRAPH}</p>',
    f'<section id="notice-period"><h2>Notice period</h2><p class="css-1ad3x">{THIRD_PARAGRAPH}</p></section>',
    '<table><thead class="table-header"><tr><th>Pier</th></tr></thead><tfoot class="footer"><tr><td>All</table>',
    f'<p class="margin-bottom">{THIRD_PARAGRAPH}</p>',
    f'<div class="border-top">{THIRD_PARAGRAPH}</div>',
    f'<div class="gutter-top narrow"><p class="u-spaceBottom">{THIRD_PARAGRAPH}</p></div>',
    f'<div class="overflow-hidden"><p class="no-ads">{THIRD_PARAGRAPH}</p></div>',
    '<p>The contract went to <span class="brand">Acme</span> last week.</p>',
    '<p><span class="brand-name">Acme</span> won it under <a class="legal-ref" href="/a">the Bridges Act</a></p>',
    '<pre><code>load = 40 <span class="hljs-comment"># tonnes at most</span></code></pre>',
    '<pre><span class="token comment">// nothing else here</span></pre>',
    '<table><tr class="header"><th>Pier</th><th>Shift</th></tr><tr class="odd"><td>One</td><td>4 cm</td></tr></table>',
    '<figure class="side"><img src="a.png"><figcaption class="credit">The bridge in 1950.</figcaption></figure>',
    f"<blockquote><p>{THIRD_PARAGRAPH}</p><footer>The county surveyor</footer></blockquote>",
    "<dl><dt>Span</dt><dd>Ten metres</dd></dl><ol><li>Close it<ul><li>Post signs</li></ul></li><li>Mend it</li></ol>",
)

INLINE_BOILERPLATE = (
    '<div class="ad">Buy two ladders and get a third one free, this week only.</div>',
    '<div class="zq-advert gutter-top"><p>Buy two ladders and get a third one free.</p></div>',
    '<div id="ad-leaderboard-2">Buy two ladders and get a third one free.</div>',
    '<p class="sponsored">Brought to you by the makers of fine ladders.</p>',
    '<ins class="adsbygoogle">Ladders!</ins>',
    '<div class="cookie-strip">We use cookies to improve this site. <button>Fine</button></div>',
    '<div class="newsletter-plug"><h3>Stay informed</h3><p>Get the news every morning.</p></div>',
    f'<section id="comments"><h2>Comments</h2>{COMMENT_HTML * 2}</section>',
    f'<section id="discussion"><h2>Discussion</h2>{COMMENT_THREAD_HTML}</section>',
    f'<section id="reader-comments"><h2>Reader comments</h2>{COMMENT_HTML * 2}</section>',
    '<div id="cookie-notice"><h3>Cookie notice</h3><p>We use cookies.</p></div>',
    f'<div class="reader-comments">{COMMENT_HTML}</div>',
    f'<section id="related"><h2>Related</h2><ul>{NAV_LINKS_HTML}</ul></section>',
    f'<div class="share-row"><a href="/a">Post</a> <a href="/b">Mail</a></div><aside>{COMMENT_HTML}</aside>',
    "<svg><svg><text>inner</text></svg><g/><text>outer</text><foreignObject><p>label</p></foreignObject></svg>",
    "<template><template>a</template>b</template><video><source src=a>Your browser cannot play this.</video>",
)

PAGE_TEMPLATES = (
    f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><article>{{}}</article><footer>© The Herald</footer>",
    f'<div class="menu"><ul>{NAV_LINKS_HTML}</ul></div><div class="story">{{}}</div><div class="footer">© The Herald</div>',
    "<main><article>{}</article></main>",
)


def extract_all_text(html):
    blocks = re.split("<[^>]*>", re.sub(r"</?(?:a|b|code|span)\b[^>]*>", "", html))
    return "\n".join(
        " ".join(unescape(block).split()) for block in blocks if block.strip()
    )


def make_articles_with(fragment):
    """Return two articles, one with the HTML fragment in the middle and one with it at the end."""
    return BODY_HTML.replace("<p>Yes.", f"{fragment}<p>Yes."), BODY_HTML + fragment


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_weak_labels(table(spark, [], PAGE_SCHEMA)))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_common_layouts(extractor, layout):
    assert extractor.model.extract(pa.array([PAGES[layout]])).to_pylist() == [
        ARTICLE_TEXT
    ]


@pytest.mark.parametrize("part", BOILERPLATE_LIKE_CONTENT)
def test_keeps_content_with_boilerplate_like_names(extractor, part):
    for template, article in product(PAGE_TEMPLATES, make_articles_with(part)):
        assert extractor.model.extract(
            pa.array([template.format(article)])
        ).to_pylist() == [extract_all_text(article)]


@pytest.mark.parametrize("part", INLINE_BOILERPLATE)
def test_removes_boilerplate_inside_article(extractor, part):
    pages = [
        template.format(article)
        for template, article in product(PAGE_TEMPLATES, make_articles_with(part))
    ]
    assert set(extractor.model.extract(pa.array(pages)).to_pylist()) == {ARTICLE_TEXT}


def test_learns_unknown_class_names_from_labelled_pages(spark):
    def make_page(page_id):
        class_names = np.roll(["absatz", "werbung", "zitat"], page_id)
        blocks = [
            (name, f"{page_id} {i} {FIRST_PARAGRAPH}")
            for i, name in enumerate(class_names)
        ]
        html = "".join(
            f'<p class="{name} n{page_id}">{text}</p>' for name, text in blocks
        )
        return html, "\n".join(text for name, text in blocks if name != "werbung")

    labelled_df = table(
        spark,
        [*map(make_page, range(60)), (None, ""), ("<p>x", None)],
        "html string, text string",
    )
    html, text = make_page(100)
    assert fit_extractor(labelled_df, ExtractorSettings(trees=10)).model.extract(
        pa.array([html])
    ).to_pylist() == [text]
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(labelled_df.limit(0))


@settings(deadline=None, database=None, max_examples=100)
@given(
    html=st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=8).map("".join),
    seed=st.integers(0, 99),
)
def test_decode_minimizes_expected_errors(html, seed):
    forest = DomForest([html])
    log_odds = np.random.default_rng(seed).normal(1, 2, len(forest.node))
    labellings = np.array(
        [(True, *rest) for rest in product((False, True), repeat=len(forest.node) - 1)]
    )
    probabilities = (1 / (1 + np.exp(np.where(labellings, -log_odds, log_odds))))[
        :, 1:
    ].prod(axis=1)
    outcomes = np.array([forest.on_path(~labelling) == 0 for labelling in labellings])
    best = min(
        labellings,
        key=lambda labelling: probabilities @ (outcomes != labelling).sum(axis=1),
    )
    assert main_text.decode(forest, log_odds).tolist() == best.tolist()


def test_exact_match_rate_on_unseen_generated_pages(extractor):
    [pages] = layouts.compose_pages(
        iter([pa.record_batch({"id": range(10**6, 10**6 + 400)})])
    )
    extracted = extractor.model.extract(pages["html"]).to_pylist()
    assert (
        np.mean(
            [
                text == expected
                for text, expected in zip(extracted, pages["text"].to_pylist())
            ]
        )
        >= 0.93
    )


def test_parses_html_like_a_browser():
    html = """<P title="a > b">Fish &amp; chi<B>ps</B>&#33;\n\t 1 < 2&nbsp;&lt;b&gt;<script>x = "</p>"</SCRIPT>
        <!-- <p>no</p> --><p>Next<br>line<svg/><ul><li>One<li>Two</ul></span>End<style>p {"""
    forest = DomForest([html])
    assert forest.texts(np.ones(len(forest.node), bool)) == [
        "Fish & chips! 1 < 2 <b>\nNext\nline\nOne\nTwo\nEnd"
    ]
    assert forest.depth.tolist() == [0, 1, 1, 1, 2, 2]


@settings(deadline=None, database=None, max_examples=200)
@given(pages=st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join)))
def test_decode_never_keeps_child_of_dropped_node(pages):
    forest = DomForest(pages)
    assert all(np.isfinite(values).all() for values in node_features(forest).values())
    keep_mask = main_text.decode(
        forest, np.random.default_rng(0).normal(2, 3, len(forest.node))
    )
    assert keep_mask[forest.roots].all() and keep_mask[forest.parent[keep_mask]].all()


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).random((3_000, 3), np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    model = BoostedTrees.fit(
        features[:2_000], labels[:2_000], trees=20, depth=3, rate=0.3
    )
    assert np.mean((model.log_odds(features[2_000:]) > 0) == labels[2_000:]) > 0.96


def test_extract_handles_edge_case_pages(spark, extractor):
    expected = {
        None: "",
        "": "",
        "<": "<",
        f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>": "",
        f"<article>{BODY_HTML}<p>{LONG_TEXT} 🎬": f"{ARTICLE_TEXT}\n{LONG_TEXT} 🎬",
        f"<article>{BODY_HTML}{f'<p>{FIRST_PARAGRAPH}' * 5_000}<a href='": "\n".join(
            [ARTICLE_TEXT, *[FIRST_PARAGRAPH] * 5_000]
        ),
        f"{'<div>' * 5_000}<article>{BODY_HTML}": ARTICLE_TEXT,
    }
    pages_df = with_conflicting_columns(
        table(spark, [(None, html) for html in expected] * 2, PAGE_SCHEMA),
        "text",
        "n_chars",
    )
    rows = assert_columns_preserved(extractor.extract(pages_df))
    assert len(rows) == 2 * len(expected) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert [
        (row.html or "")[:30] for row in rows if row.text != expected[row.html]
    ] == []
    assert extractor.extract(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_job_extracts_article_from_every_page(spark, data_dir):
    input_pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    pages = input_pages.merge(
        jobs.extract_main_text(spark, data_dir).toPandas(), how="left"
    )
    for page in pages.itertuples():
        assert page.text == extract_all_text(
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
