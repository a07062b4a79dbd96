"""Tests for malformed HTML parsing, the CRF (against brute force) and extraction on unseen pages."""

import random
from itertools import product

import numpy as np
import pytest

from promptframe.llm.crf import LabelledSequence, ChainModel
from promptframe.llm.html_blocks import parse_page
from promptframe.llm.main_text import MainTextExtractor
from promptframe.session import create_arrow_dataframe
from tests.llm.support import collect_sorted, prose

LABELLED_SCHEMA = "html string, main_text string"


def made_up_page(seed: int, paragraphs: int = 0) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_text(max_words: int) -> str:
        return " ".join(prose(rng.getrandbits(30), rng.randint(1, max_words)).split())

    blocks = [
        random_text(8),
        *(random_text(60) for _ in range(paragraphs or rng.randint(1, 6))),
    ]
    page_sections = [
        f"<nav><a href=/>{random_text(2)}</a></nav>",
        f"<div class='cookieNotice'>{random_text(40)}</div>",
        f"<aside><p>{random_text(60)}</aside>",
        f"<div id=comments><p>{random_text(60)}<p>{random_text(60)}</div>",
        f"<footer>{random_text(20)}</footer>",
    ]
    rng.shuffle(page_sections)
    body = [f"<h1>{blocks[0]}</h1>", *(f"<p>{block}</p>" for block in blocks[1:])]
    body.insert(rng.randint(1, len(body)), f"<div class='ad'>{random_text(20)}</div>")
    page_sections.insert(rng.randint(0, 5), f"<article>{''.join(body)}</article>")
    return "".join(page_sections), "\n\n".join(blocks)


def labelling_scores(
    model: ChainModel, features: list, edges: list
) -> dict[tuple, float]:
    def score(labels: tuple) -> float:
        emission_score = sum(
            model.weights[n]
            for names, label in zip(features, labels)
            for n in names
            if label
        )
        transitions = zip(edges[1:], labels, labels[1:])
        return emission_score + sum(
            model.transitions[edge][a][b] for edge, a, b in transitions
        )

    return {
        labels: score(labels) for labels in product([False, True], repeat=len(edges))
    }


def random_chain(rng: random.Random) -> LabelledSequence:
    length = rng.randint(1, 6)
    features = [rng.sample("abcde", 2) for _ in range(length)]
    return LabelledSequence(
        features, rng.choices([0, 1], k=length), rng.choices([False, True], k=length)
    )


@pytest.fixture(scope="module")
def extractor(spark):
    pages = [
        *map(made_up_page, range(80)),
        made_up_page(1, 300),
        (None, "a"),
        ("<p>a", None),
    ]
    return MainTextExtractor.train(
        create_arrow_dataframe(spark, pages, LABELLED_SCHEMA), max_chains=70
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<br>e<p><b>f<P>g</p>h", ["a bc d e", "f", "g", "h"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy x < y",
            ["<p> &amp; éé © x < y"],
        ),
        (
            '<script>a="</p><p>x"</SCRIPT >b<style>c</style><title>d</title><!-- <p>e -->',
            ["b"],
        ),
        ("<a title='x>y' href=z>a</a><?pi?><![CDATA[b]]><!doctype html>", ["a"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<button>d</button><svg/>e",
            ["ce"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<b><p>a</b>b</div></p><span>c<div>d</div>e", ["ab", "c", "d", "e"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<p class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
    ],
    ids=range(10),
)
def test_parses_malformed_html(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_viterbi_finds_highest_scoring_labelling():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    for features, edges, _ in (random_chain(rng) for _ in range(200)):
        weights = dict(zip("abcde", np_rng.normal(size=5).tolist()))
        model = ChainModel(weights, np_rng.normal(size=(2, 2, 2)).tolist())
        scores = labelling_scores(model, features, edges)
        assert scores[tuple(model.decode(features, edges))] == pytest.approx(
            max(scores.values())
        )


def test_training_maximises_regularised_likelihood():
    rng = random.Random(2)
    np_rng = np.random.default_rng(2)
    chains = [random_chain(rng) for _ in range(20)]

    def loss(parameters: np.ndarray) -> float:
        model = ChainModel(
            dict(zip("abcde", parameters)), parameters[5:].reshape(2, 2, 2).tolist()
        )
        scores = [
            (labelling_scores(model, *chain[:2]), tuple(chain.labels))
            for chain in chains
        ]
        neg_log_likelihoods = [
            np.logaddexp.reduce(list(s.values())) - s[labels] for s, labels in scores
        ]
        return np.mean(neg_log_likelihoods) + 0.05 * parameters @ parameters

    fitted = ChainModel.fit(chains, edge_kinds=2, penalty=0.1)
    fitted_params = np.append(list(fitted.weights.values()), fitted.transitions)
    assert all(
        loss(fitted_params) < loss(fitted_params + np_rng.normal(0, 0.03, 13))
        for _ in range(30)
    )


def test_extracts_main_text_from_unseen_pages(frame, extractor):
    pages = [made_up_page(seed) for seed in range(1000, 1100)] + [
        made_up_page(5, 3000)
    ] * 2
    rows = (
        frame(LABELLED_SCHEMA, *pages)
        .withColumn("text", extractor.extract("html"))
        .collect()
    )
    assert [row.text for row in rows] == [row.main_text for row in rows]


def test_handles_edge_case_pages(frame, extractor):
    nested_page = (
        "<article><h1>Title</h1>"
        + "<div><b>" * 20_000
        + "<p>Deep text."
        + "</i>" * 20_000
    )
    pages = [None, "", " ", "<nav><a href=/>only a menu"]
    pages += ["<" * 50_000 + "<nav>", "<a " * 50_000, nested_page]
    pages_df = frame("page_id int, html string", *enumerate(pages))
    rows = collect_sorted(
        pages_df.select("page_id", extractor.extract("html").alias("text")), "page_id"
    )
    assert [row.text for row in rows[:4]] == [""] * 4 and rows[
        -1
    ].text == "Title\n\nDeep text."
    assert frame("html string").select(extractor.extract("html")).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        MainTextExtractor.train(frame(LABELLED_SCHEMA))
