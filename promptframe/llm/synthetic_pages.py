"""Synthetic web pages labelled with their main text, used to train the default extractor.

A page marks its sections with semantic tags, with descriptive class names, or not at all. As on
real pages, some class names are ambiguous and some in the article are misleading. Main content and
boilerplate share one vocabulary of nonsense words, so a model can only learn from structure.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba do el fi gu ha in jo ka lu me no or pi ra su te ul ve wo".split()
WORDS = [a + b * (len(a + b) % 3) for a in SYLLABLES for b in ("", *SYLLABLES)]
# Maps each page section to its semantic tags and conventional class names.
SECTION_MARKUP = {
    "header": (["header"], ["header", "site-header", "masthead", "topbar"]),
    "menu": (["nav"], ["nav", "menu", "main-menu", "navbar", "breadcrumbs"]),
    "notice": ([], ["cookie-banner", "notice", "consent", "modal", "alert"]),
    "advert": ([], ["ad", "ad-slot", "advert", "sponsored", "promo"]),
    "aside": (["aside"], ["sidebar", "related", "widget", "share", "related-posts"]),
    "form": (["form"], ["newsletter", "search", "signup"]),
    "comments": ([], ["comments", "comment-list", "discussion", "responses"]),
    "comment": (["article"], ["comment", "reply", "item", "post"]),
    "footer": (["footer"], ["footer", "site-footer", "bottom", "legal"]),
    "byline": ([], ["byline", "post-meta", "author"]),
    "article": (["article"], ["article", "post", "story", "entry"]),
    "body": ([], ["entry-content", "article-body", "content", "text"]),
    "main": (["main"], ["main", "content", "main-content", "column"]),
}
# Names that suggest boilerplate but appear on article elements. {} is filled with a random word.
MISLEADING_CLASS_NAMES = {
    "article": [
        "post author-{}",
        "story {}-top",
        "entry social-{}",
        "{}-side",
        "meta-{} article",
    ],
    "section": [
        "discussion",
        "responses",
        "legal",
        "related-{}",
        "social-{}",
        "{}-search",
        "{}",
    ],
    "text": ["{}-top", "{}-bottom", "side-{}", "{}-head", "author-{}", "legal-{}"],
}
NOTICES = (
    "We use cookies.",
    "Read our privacy policy.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "&copy; All rights reserved.",
)


def generate_labelled_pages(spark: SparkSession, seeds: range) -> DataFrame:
    """Generate one ``(html, main_text)`` row per seed on the executors."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(
                *(PageGenerator(seed).page() for seed in batch["id"].to_pylist())
            )
            yield pa.record_batch({"html": html, "main_text": main_text})

    seeds_df = spark.range(seeds.start, seeds.stop, seeds.step)
    return seeds_df.mapInArrow(generate_batches, "html string, main_text string")


class PageGenerator(random.Random):
    """Generates a single random page and its ground-truth main text from a seed."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.style = self.choice(["semantic", "named", "bare"] * 2 + ["mixed"])
        self.misleads = self.chance(0.3)
        self.main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        content_only = [
            self.article,
            lambda: self.paragraph(self.choice(["p", "div", "span"])),
        ]
        html = self.choice(content_only * 3 + [self.furnished] * 60)()
        if self.chance(0.9 if len(self.main_blocks) > 1 else 0.6):
            html = f"<html><head><title>{self.words(2, 8)}</title></head><body>{html}</body></html>"
        return html, "\n\n".join(self.main_blocks)

    def furnished(self) -> str:
        top = (
            self.some(0.3, self.notice)
            + self.some(0.7, self.header)
            + self.some(0.7, self.menu)
        )
        top += self.some(0.4, self.advert)
        main = self.some(0.2, self.menu) + self.some(0.95, self.article)
        bottom = self.some(0.25, self.aside) + self.some(0.2, self.form)
        bottom += self.some(0.2, self.advert) + self.some(0.5, self.comments)
        if self.chance(0.5):
            main, bottom = main + bottom, ""
        main = self.part("main", main) if self.chance(0.5) else main
        columns = self.sample([main, self.some(0.5, self.aside)], 2)
        if self.chance(0.1):
            columns.insert(0, self.several(0, 5, lambda: self.link() + "<br>"))
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        body = top + "".join(columns) + bottom + self.some(0.9, self.footer)
        body += self.some(0.25, self.notice)
        if self.chance(0.4):
            tag, name = self.choice(
                [("div", "page"), ("div", "wrap has-sidebar"), ("form", "all")]
            )
            body = f'<{tag} class="{name}">{body}</{tag}>'
        return body

    def article(self) -> str:
        header = ""
        if self.chance(0.9):
            header = self.kept(self.choice(["h1"] * 6 + ["h2"]), self.prose(1, 12, 0.3))
            if self.style != "bare":
                header += self.some(0.15, lambda: self.part("byline", self.words(2, 6)))
                header = self.part("header", header) if self.chance(0.15) else header
        tag = self.choice(["p"] * 6 + ["div"])
        count = self.choice([1, 1, 2, 3, 4, 6, 9, 14])
        blocks = [self.paragraph(tag)] + [
            self.article_piece(tag) for _ in range(count - 1)
        ]
        if self.chance(0.25):
            wrapper = self.choice(["section", "div"])
            groups = ("".join(blocks[i : i + 3]) for i in range(0, count, 3))
            separator = self.some(
                0.3, self.menu if self.style == "bare" else self.advert
            )
            blocks = [
                separator.join(f"<{wrapper}>{group}</{wrapper}>" for group in groups)
            ]
        blocks.append(
            self.several(0, 3 * self.chance(0.1 + 0.6 * self.misleads), self.section)
        )
        body = (
            self.part("body", "".join(blocks)) if self.chance(0.35) else "".join(blocks)
        )
        if self.style != "bare":
            body += self.some(0.1, self.footer) + self.some(0.1, self.comments)
        if self.style != "bare" and (attr := self.misleading("article", "class", 0.4)):
            return f"<article{attr}>{header}{body}</article>"
        return self.part(self.choice(["article"] * 4 + ["main"]), header + body)

    def section(self) -> str:
        tag = self.choice(["section"] * 3 + ["div"])
        attr = self.misleading("section", "id", 0.8)
        heading_tag = self.choice(["h2", "h2", "h3"])
        heading_prob = 0.7 if tag == "section" else 1
        heading = self.some(
            heading_prob, lambda: self.kept(heading_tag, self.prose(1, 5, 0.1))
        )
        return f"<{tag}{attr}>{heading}{self.several(1, 4, lambda: self.paragraph('p'))}</{tag}>"

    def misleading(self, kind: str, attribute: str, probability: float) -> str:
        name = self.choice(MISLEADING_CLASS_NAMES[kind]).format(
            self.choice(WORDS) + "x"
        )
        return f' {attribute}="{name}"' * (self.misleads and self.chance(probability))

    def article_piece(self, tag: str) -> str:
        kind = self.choice(
            ["text"] * 12 + ["heading", "list", "quote", "code", "table", "insert"]
        )
        if kind == "heading":
            return self.kept(
                self.choice(["h2", "h3"]), self.prose(1, 7, 0.2)
            ) + self.paragraph(tag)
        if kind == "list":
            list_tag = self.choice(["ul", "ol"])
            items = self.several(2, 5, lambda: self.kept("li", self.prose(1, 15, 0.5)))
            return f"<{list_tag}>{items}</{list_tag}>"
        if kind == "quote":
            if self.chance(0.5):
                return self.paragraph("blockquote")
            outer_tag, inner_tag = self.choice(
                [("blockquote", "p"), ("figure", "figcaption")]
            )
            return f"<{outer_tag}>{self.paragraph(inner_tag)}</{outer_tag}>"
        if kind == "code":
            return self.kept("pre", self.words(3, 30))
        if kind == "table":
            rows = (
                self.several(
                    2, 3, lambda cell=cell: self.kept(cell, self.prose(1, 4, 0.2))
                )
                for cell in (self.choice(["th", "td"]), "td", "td")
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if kind == "insert":
            boilerplate = [self.advert, self.aside, self.form, self.notice, self.menu]
            return (self.menu if self.style == "bare" else self.choice(boilerplate))()
        return self.paragraph(tag)

    def paragraph(self, tag: str) -> str:
        text = self.prose(1, self.choice([4, 20, 50, 80, 120]), 0.85)
        text += self.some(0.03, lambda: " " + self.choice(NOTICES[:3]))
        words = text.split()
        link_end = self.randint(1, 3)
        linked_text = (
            f'<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}'
        )
        return self.kept(tag, text, linked_text if self.chance(0.2) else text)

    def kept(self, tag: str, text: str, markup: str | None = None) -> str:
        self.main_blocks.append(text)
        attr = self.misleading("text", "class", 0.25 * (tag != "div"))
        return f"<{tag}{attr}>{markup or text}</{tag}>"

    def header(self) -> str:
        tag = self.choice(["h1", "div", "div", "p"])
        site_name = self.link() if self.chance(0.6) else self.words(1, 3)
        extras = self.some(0.4, lambda: self.blurb(3, 14)) + self.some(0.4, self.menu)
        return self.part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def menu(self) -> str:
        if self.chance(0.3):
            return self.part("menu", self.several(2, 7, lambda: self.link() + " | "))
        return self.part("menu", self.links(2))

    def notice(self) -> str:
        return self.part(
            "notice", self.blurb(5, 50, notice=0.5) + self.some(0.4, self.link)
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.link(12) if self.chance(0.3) else self.blurb(2, 40, 0.2)
        )

    def aside(self) -> str:
        def generate_teaser() -> str:
            tag = "article" if self.style == "semantic" and self.chance(0.4) else "div"
            return f"<{tag}><h4>{self.link(7)}</h4>{self.blurb(5, 35)}</{tag}>"

        generators = [
            lambda: self.links(9),
            lambda: self.several(1, 4, generate_teaser),
        ]
        generators += [lambda: self.blurb(8, 70)] * (self.style != "bare")
        heading = self.some(0.6, lambda: f"<h3>{self.words(1, 3)}</h3>")
        return self.part(
            "aside", heading + self.several(1, 2, lambda: self.choice(generators)())
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        content = self.some(0.6, lambda: self.blurb(4, 25, 0.4)) + fields
        return (
            self.part("form", content)
            if self.style == "named"
            else f"<form>{content}</form>"
        )

    def comments(self) -> str:
        template = self.part("comment", "{}")
        span = "<span>{}</span>" if self.style == "bare" else ""
        byline = self.choice(
            ["<div>{}</div>", '<p><a href="/">{}</a></p>', "<h4>{}</h4>", span]
        )
        body = self.part("body", "{}") if self.chance(0.3) else "{}"

        def generate_comment() -> str:
            text = self.several(
                1, 2, lambda: f"<p>{self.prose(3, self.choice([20, 70]), 0.8)}</p>"
            )
            return template.format(byline.format(self.words(1, 3)) + body.format(text))

        heading = self.some(
            0.7, lambda: f"<h{(n := self.randint(2, 3))}>{self.words(1, 2)}</h{n}>"
        )
        content = (
            heading + self.several(1, 5, generate_comment) + self.some(0.3, self.form)
        )
        return self.part("comments", content)

    def footer(self) -> str:
        content = self.some(0.4, lambda: self.links(2)) + self.blurb(3, 35, notice=0.6)
        return self.part("footer", content)

    def part(self, kind: str, content: str) -> str:
        tags, class_names = SECTION_MARKUP[kind]
        style = self.style
        if style == "mixed":
            is_main_content = kind in ("article", "body", "main")
            style = self.choice(["semantic", "named"] + ["bare"] * 4 * is_main_content)
        if style == "semantic" and tags:
            return f"<{tags[0]}>{content}</{tags[0]}>"
        if style == "bare":
            name = self.some(0.6, lambda: f' class="x{self.randint(1, 999)}"')
            return f"<div{name}>{content}</div>"
        tag = self.choice(["div", "div", "div", "section"])
        name = self.choice(class_names) + self.some(
            0.15, lambda: f"-{self.choice(WORDS)}x"
        )
        return f'<{tag} {self.choice(["class", "id"])}="{name}">{content}</{tag}>'

    def blurb(self, min_len: int, max_len: int, notice: float = 0.0) -> str:
        text = self.some(notice, lambda: self.choice(NOTICES) + " ") + self.prose(
            min_len, max_len, 0.8
        )
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def links(self, max_len: int) -> str:
        return (
            f"<ul>{self.several(2, 7, lambda: f'<li>{self.link(max_len)}</li>')}</ul>"
        )

    def link(self, max_len: int = 2) -> str:
        return f'<a href="/">{self.prose(1, max_len, 0.15)}</a>'

    def prose(self, min_len: int, max_len: int, period_prob: float) -> str:
        return self.words(min_len, max_len) + "." * self.chance(period_prob)

    def words(self, min_len: int, max_len: int) -> str:
        return " ".join(
            self.choices(WORDS, k=self.randint(min_len, max_len))
        ).capitalize()

    def several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(generate() for _ in range(self.randint(min_count, max_count)))

    def some(self, probability: float, generate) -> str:
        return generate() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random() < probability
