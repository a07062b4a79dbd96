"""Tests for the bundled pretrained extractor on stored pages and unseen layouts."""

import html
import re
from collections import Counter

import pytest

from promptframe.llm import queries
from promptframe.llm.main_text import MainTextExtractor
from promptframe.llm.synthetic_pages import PageGenerator
from tests.llm.support import (
    collect_sorted,
    prose,
    read_sorted_rows,
    with_conflicting_columns,
)

# Hand-written synthetic layout templates. [n] expands to n words of main text, (n) to n words
# of boilerplate, and @ to a link.
LAYOUTS = {
    "news": """<header><h1>(2)</h1><nav>@@@</nav></header><div class=cookie-bar>(25)</div><main>
        <article><h1>[7]</h1><p>[60]<p>[2]<div class=ad-inline>(20)</div><h2>[3]</h2><p>[45]
        <ul><li>[3]<li>[4]</ul></article><section id=comments><h3>(1)</h3><article><p>(70)</article>
        <article><p>(50)</article></section></main><aside><p>(60)</aside><footer>(12)</footer>""",
    "named divs": """<div id=top>(4)</div><div class=navBar>@@@@</div><div id=wrapper>
        <div id=content><h2>[5]</h2><div class=para>[50]</div><div class=para>[30]</div>
        <div class=para>[3]</div></div>
        <div id=sidebar><p>(40)</p><ul><li>@<li>@</ul></div></div><div id=footer>(20)</div>""",
    "table": """<table><tr><td colspan=2>@ @ @</td></tr><tr><td>@<br>@<br>@</td><td><h1>[6]</h1>
        <p>[70]</p><p>[40]</p></td></tr><tr><td colspan=2>&copy; (8)</td></tr></table>""",
    "meaningless names": """<div class=a1>@@@</div><div class=b2>(18)</div><div class=c3>
        <div class=d4><h1>[6]</h1><p>[55]<p>[1]<p>[35]</div><div class=e5><h3>(2)</h3>
        <div class=f6><b>(1)</b><p>(40)</div><div class=f6><b>(1)</b><p>(65)</div>
        <div class=f6><b>(1)</b><p>(50)</div></div></div><div class=g7>(15) @</div>""",
    "no container": "<nav>@@@</nav><h1>[5]</h1><p>[40]<p>[4]<p>[60]<footer>(20)</footer>",
    "only a paragraph": "<p>[30]</p>",
    "only text": "[30]",
    "only a word": "<html><body><article><p>[1]</article>",
    "no headline": """<div><ul><li>@<li>@</ul></div><div><p>[50]<p>[20]<p>[35]</div>
        <div><p>(12)<form><input><button>(1)</button></form></div><div>&copy; (6)</div>""",
    "split article": """<nav>@@</nav><main><h1>[5]</h1><div class=story-part><p>[50]<p>[20]</div>
        <div class=promo><p>(30)</div><div class=story-part><p>[40]</div><div class=related><h3>(2)
        </h3>@@</div></main><form><p>(14)<input></form>""",
    "split article without names": """<div>@@@</div><div><h1>[5]</h1><div><p>[50]<p>[20]</div>
        <div>@ @</div><div><p>[40]<p>[25]</div></div><div><p>(15)</div>""",
    "furniture inside the article": """<article><header><h1>[6]</h1></header><p>[50]
        <aside>(25)</aside><blockquote>[15]</blockquote><pre>[9]</pre><p>[30]
        <div class=share>@@</div>
        <footer>(9)</footer><div class=comments><div class=comment><p>(45)</div></div></article>""",
    "roles": """<div role=banner>(5)</div><div role=navigation>@@</div><div role=main><h1>[4]</h1>
        <p>[25]</div><div role=complementary><p>(70)</div><div role=contentinfo>(30)</div>""",
    "long comments": """<div class=post><h1>[4]</h1><p>[15]</div><div class=user-comments>
        <p>(90)<p>(80)<p>(100)</div>""",
    "sections named by their subject": """<nav>@@</nav><article><h1>[5]</h1><p>[40]</p>
        <section id=related-work><h2>[2]</h2><p>[50]</section>
        <section id=social-history><p>[35]</section>
        <section id=discussion><h2>[1]</h2><p>[45]<p>[30]</section></article>""",
    "a discussion among readers": """<article><h1>[5]</h1><p>[60]<p>[40]</p><section id=discussion>
        <h2>(1)</h2><div><h4>(2)</h4><p>(30)</div><div><h4>(1)</h4><p>(45)</div></section>""",
    "style names": "<article><h1>[4]</h1><p>[30]<p class=margin-top>[25]<p>[20]</article>",
    "an author's name": '<nav>@@</nav><article class="post author-jane"><p>[50]<p>[30]</article>',
}
# Same template syntax, but held out from feature selection and the choice of training pages.
HELD_OUT_LAYOUTS = [
    """<div class=skip-link>@</div><header class=gh-head>@@@</header><main id=site-main>
    <article class="article tag-news"><header class=article-header><h1>[8]</h1></header>
    <section class=gh-content><p>[70]<h2>[4]</h2><p>[55]</section></article></main>
    <aside class=read-more-wrap><article class=post-card><h2>@</h2><p>(30)</article></aside>""",
    """<nav class=docs-sidebar>@@@@@@</nav><div class=document><section id=install><h1>[2]</h1>
    <p>[25]<pre>[8]</pre><section id=search-syntax><h2>[2]</h2><p>[40]</section>
    <section id=login-flow><h2>[3]</h2><p>[35]</section></section></div><footer>(10)</footer>""",
    """<div id=gdpr-consent-tool><p>(35)<button>(1)</button></div><div class=layout>
    <div class=story-wrapper><h1>[9]</h1><div class=story-text><p>[45]<p>[50]</p>
    <div class=dfp-ad-leaderboard>Advertisement</div><p>[38]</div></div>
    <div class=most-popular-stories><h3>(2)</h3><ol><li>@<li>@<li>@</ol></div></div>""",
    """<header>@@</header><main><h1 class=text-top>[4]</h1><p class="mt-4 border-bottom">[44]
    <ul class=list-disc><li>[6]<li>[7]<li>[5]</ul><p class=align-top>[28]</main>
    <div class=sticky-footer-cta><p>(14) @</div>""",
    """<div id=navigation>@@@@</div><div id=primary><article id=post-12 class="post type-post">
    <h2 class=entry-title>[6]</h2><div class=entry-content><p>[80]<p>[22]</p>
    <div class=sharedaddy-share><h3>(2)</h3><ul><li>@<li>@</ul></div></div></article>
    <div id=disqus_thread><div><b>(2)</b><p>(40)</div><div><b>(1)</b><p>(25)</div></div></div>""",
    """<div class=topnav>@@@</div><div class=recipe><h1>[3]</h1><p>[30]<h2>[1]</h2>
    <ul><li>[3]<li>[4]<li>[2]</ul><h2>[1]</h2><ol><li>[20]<li>[24]</ol></div>
    <div class=newsletter-optin><p>(18)<form><input></form></div>
    <div class=pagefoot>&copy; (5)</div>""",
    """<article><h1>[6]</h1><section id=abstract><h2>[1]</h2><p>[60]</section>
    <section id=side-effects><h2>[2]</h2><p>[42]</section>
    <section id=informed-consent><h2>[2]</h2><p>[33]</section></article><aside>@@@</aside>""",
    """<div class=Header_root__a1>@@@</div><div class=Article_root__b2><h1>[7]</h1>
    <div class=Article_body__c3><p>[52]<p>[47]</div></div><div class=Comments_root__d4>
    <div class=Comment_item__e5><span>(1)</span><p>(28)</div></div>
    <div class=Footer_root__f6><p>(16)</div>""",
]


def filled(layout: str) -> tuple[str, str]:
    main_text_blocks = []

    def expand_placeholder(match: re.Match) -> str:
        word_count = int(match[2])
        text = " ".join(prose(match.start(), word_count).split()).rstrip(".,") + "." * (
            word_count > 8
        )
        main_text_blocks.extend([text] * (match[1] == "["))
        return text

    page = re.sub(
        r"([\[(])(\d+)[\])]",
        expand_placeholder,
        layout.replace("@", "<a href=/>(2)</a> "),
    )
    return page, "\n\n".join(main_text_blocks)


@pytest.fixture(scope="module")
def extractor():
    return MainTextExtractor.stock()


def test_query_extracts_article_text_from_stored_pages(spark, any_data):
    rows = collect_sorted(queries.html_main_text(spark, any_data), "page_id")
    for row, page in zip(rows, read_sorted_rows(any_data, "pages"), strict=True):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)) for part in article.split("<p>")
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        assert row == (page["page_id"], page["url"], text, len(text))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_hand_written_layouts(extractor, name):
    page, main_text = filled(LAYOUTS[name])
    assert extractor.main_text(page) == main_text


def test_accuracy_on_held_out_pages(extractor):
    correct, total = Counter(), Counter()
    for generator in map(PageGenerator, range(10_000, 10_700)):
        page, main_text = generator.page()
        correct[generator.style] += extractor.main_text(page) == main_text
        total[generator.style] += 1
    assert all(
        correct[style] > (0.8 if style == "bare" else 0.95) * total[style]
        for style in total
    )


def test_accuracy_on_held_out_layouts(extractor):
    is_correct = [
        extractor.main_text(page) == text
        for page, text in map(filled, HELD_OUT_LAYOUTS)
    ]
    assert sum(is_correct) >= 0.75 * len(is_correct)


def test_bundled_weights_match_retrained_model(spark, extractor):
    retrained = MainTextExtractor.from_json(
        MainTextExtractor.train_stock(spark).to_json()
    )
    assert retrained.model.weights == pytest.approx(extractor.model.weights, abs=0.25)


def test_handles_duplicate_rows_and_conflicting_columns(frame, extractor):
    page, main_text = filled(LAYOUTS["news"])
    pages_df = with_conflicting_columns(
        frame("page_id int, html string", (None, page), (None, page)), "text"
    )
    rows = pages_df.withColumn("text", extractor.extract("html")).collect()
    assert [row.text for row in rows] == [main_text] * 2
