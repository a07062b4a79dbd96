"""Extract text, DOM ancestor and layout features for each block of a page."""

import re
from bisect import bisect
from collections import Counter
from itertools import pairwise

from promptframe.llm.html_blocks import HEADINGS, Block, Element, Page

# Keywords commonly used in tags, classes, ids and roles to identify page sections. Listed in
# priority order: if an element matches several sections, the first one applies.
SECTION_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog gdpr modal notice overlay popup",
    "form": "fieldset form login newsletter search signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar"
    " social tags teaser trending widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "byline": "author byline meta",
    "header": "banner hdr head header logo masthead top topbar",
    "article": "article entry post prose story",
    "main": "content main",
}
KEYWORD_TO_SECTION = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
CONTENT_SECTIONS = frozenset({"article", "main"})
# Generic words that often accompany a section keyword in a name without changing its meaning.
FILLER_WORDS = frozenset(
    "area bar block body box buttons container inline inner item items left links list outer page"
    " panel posts primary right secondary section site slot user wrap wrapper".split()
)
# Ambiguous section keywords that could also be the topic of a section within an article.
TOPIC_WORDS = frozenset(
    "discussion legal popular related responses search social".split()
)
STRUCTURE_TAGS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol pre section table ul".split()
)
# Tags that structure text, as opposed to layout containers.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe a page's state or topic, not a section.
STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|is|tag|category)[-_]\S*"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of|advertisement|sponsored|newsletter"
    r"|sign (?:in|up)|log in|subscribe",
)
MAX_NOTICE_CHARS = 300
SENTENCE_TERMINATORS = frozenset('.!?…。！？"”»')

SAME_CONTAINER, SAME_PART, OTHER_PART = range(3)
N_EDGE_TYPES = 3


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and the type of its incoming edge from the previous block."""
    layout = _LayoutStats(page)
    features = [_text_features(block) + layout.features(block) for block in page.blocks]
    edges = [
        layout.edge(prev_block, next_block)
        for prev_block, next_block in pairwise(page.blocks)
    ]
    kinds, contexts = (
        [*map(extractor, page.blocks)] for extractor in (layout.kind, layout.setting)
    )
    for idx, edge in enumerate(edges):
        kind_pair = f"{kinds[idx]},{kinds[idx + 1]}"
        features[idx] += [
            f"next={kind_pair},{edge}",
            f"next={kind_pair},{contexts[idx + 1]}",
        ]
        features[idx + 1].append(f"previous={kind_pair},{edge}")
    return features, [OTHER_PART, *edges][: len(features)]


def _text_features(block: Block) -> list[str]:
    return [
        f"length={bisect((12, 30, 80, 200, 500), len(block.text))}",
        f"links={bisect((0.01, 0.4, 0.8), block.link_share)}",
        f"sentence={block.text[-1] in SENTENCE_TERMINATORS}",
        f"notice wording={_is_notice(block)}",
    ]


def _is_notice(block: Block) -> bool:
    return len(block.text) < MAX_NOTICE_CHARS and bool(
        NOTICE_PATTERN.search(block.text.lower())
    )


def _infer_section_from_names(
    element: Element, in_content: bool
) -> tuple[str | None, str | None]:
    """Return the section that an element's names fully match, and any partial match as a hint.

    "comment-list" is a full match. "margin-top" and "related-work" only contain a section keyword.
    """
    if element.tag in ("html", "head", "body"):
        return None, None
    if not element.names:
        return KEYWORD_TO_SECTION.get(element.tag), None
    matches = {KEYWORD_TO_SECTION.get(element.tag)}
    hints = set()
    for name in STATE_CLASS_PATTERN.sub("", element.names).split():
        words = {word.lower() for word in NAME_TOKEN_PATTERN.findall(name)}
        is_topic = in_content and words <= TOPIC_WORDS
        is_full_match = (
            words - FILLER_WORDS <= KEYWORD_TO_SECTION.keys() and not is_topic
        )
        for section in map(KEYWORD_TO_SECTION.get, words):
            (matches if is_full_match or section in CONTENT_SECTIONS else hints).add(
                section
            )
    return _highest_priority_section(matches), _highest_priority_section(hints)


def _highest_priority_section(sections: set[str | None]) -> str | None:
    return next((section for section in SECTION_KEYWORDS if section in sections), None)


class _LayoutStats:
    """Per-element subtree aggregates and properties inherited from ancestors."""

    def __init__(self, page: Page) -> None:
        self.page, self.elements = page, page.elements
        self._sum_subtrees(page)
        self._inherit()
        self.shapes = Counter((e.parent, e.tag, e.names) for e in page.elements)
        candidates = [
            b for b in page.blocks if self.parts[b.element] <= CONTENT_SECTIONS
        ]
        self.marks_content = any(self.parts[block.element] for block in candidates)
        self.marks_article = any(
            "article" in self.parts[block.element] for block in candidates
        )
        self.foreign: Counter = Counter()
        for block in page.blocks:
            if hint_idx := self.hinted[block.element]:
                nested_sections = (
                    self.parts[block.element] - self.parts[hint_idx] - {"main"}
                )
                is_boilerplate = (
                    nested_sections or self._lies_in_signed(block) or _is_notice(block)
                )
                self.foreign[hint_idx] += len(block.text) * (
                    1 if is_boilerplate else block.link_share
                )
        self.core = self._find_core(candidates)
        self.story, self.headline = self._find_story(candidates)

    def features(self, block: Block) -> list[str]:
        element_idx = block.element
        container = self.container[block.element]
        tag = self._tag_of(block)
        sections = self.parts[element_idx]
        parent = self.elements[container].parent
        link_density = 1 - self.prose[container] / self.chars[container]
        role = self._role_of(element_idx)
        kind = self.kind(block)
        core_pos = self._side_of(self.core, element_idx)
        story_pos = self._side_of(self.story, element_idx)
        is_repeated = self._is_repeated(container) or self._is_repeated(parent)
        is_comment_like = self._lies_in_signed(block)
        return [
            "bias",
            f"tag={tag}",
            f"container={self.elements[container].tag}",
            *(f"ancestor={ancestor}" for ancestor in self.ancestors[element_idx]),
            *(f"part={section}" for section in sections),
            f"nearest={self.nearest[element_idx]},headline={tag == 'h1'},{'article' in sections}",
            f"role={role}",
            f"role={role},marked={self.marks_content}",
            f"article={'article' in sections},marked={self.marks_article}",
            f"core={core_pos},{role}",
            f"story={story_pos},{role}",
            f"story={story_pos},{core_pos},{kind}",
            f"headline={self._side_of(self.headline, element_idx)},{story_pos}",
            f"leads to core={kind == 'heading' and self._side_of(container, self.core or 0)}",
            f"page prose={bisect((0.3, 0.6, 0.95), len(block.text) / self.chars[0])},{role}",
            f"direct={container in (self.core, self.story)},{tag in TEXT_TAGS},{role}",
            f"container links={bisect((0.05, 0.3, 0.7), link_density)}",
            f"list links={self._is_link_list(element_idx)}",
            f"container prose={bisect((0.05, 0.2, 0.5), self._prose_share(container))}",
            f"repeated={is_repeated},signed={is_comment_like},{story_pos}",
            f"signed={is_comment_like},{role}",
            f"beside headline={container == self.container[self.headline or element_idx]},{core_pos}",
            f"place={bisect((0.1, 0.3, 0.7, 0.9), element_idx / len(self.elements))},{role}",
            *self._hint_features(element_idx, f"{story_pos},{core_pos}"),
        ]

    def kind(self, block: Block) -> str:
        if block.link_share > 0.7:
            return "link"
        return "heading" if self._tag_of(block) in HEADINGS else "text"

    def setting(self, block: Block) -> str:
        """Summarize a block's layout context, for use in the previous block's features."""
        core_pos = self._side_of(self.core, block.element)
        return f"{self._role_of(block.element)},{core_pos},signed={self._lies_in_signed(block)}"

    def edge(self, prev_block: Block, next_block: Block) -> int:
        if self.parts[prev_block.element] != self.parts[next_block.element]:
            return OTHER_PART
        same_container = (
            self.container[prev_block.element] == self.container[next_block.element]
        )
        return SAME_CONTAINER if same_container else SAME_PART

    def _hint_features(self, element_idx: int, context: str) -> list[str]:
        """Return features for classifying the nearest ancestor whose name suggests boilerplate."""
        if not (hint_idx := self.hinted[element_idx]):
            return []
        tag = self.elements[hint_idx].tag
        first_block = self.page.blocks[self.first_block[hint_idx]]
        tag_type = (
            "text"
            if tag in TEXT_TAGS
            else tag if tag in ("article", "section") else "box"
        )
        boilerplate_bucket = bisect(
            (0.1, 0.5), self.foreign[hint_idx] / self.chars[hint_idx]
        )
        parent_section = self.nearest[self.elements[hint_idx].parent]
        return [
            f"hint={self.hints[hint_idx]},{tag_type}",
            f"hinted={tag_type},{parent_section}",
            f"hinted={tag_type},{context}",
            f"hinted={tag_type},foreign={boilerplate_bucket}",
            f"hinted={tag_type},{self._tag_of(first_block)},foreign={boilerplate_bucket > 1}",
        ]

    def _sum_subtrees(self, page: Page) -> None:
        n_elements = len(page.elements)
        self.chars, self.prose = [0] * n_elements, [0.0] * n_elements
        self.blocks, self.headlines, self.last = (
            [0] * n_elements,
            [0] * n_elements,
            list(range(n_elements)),
        )
        self.first_block = [len(page.blocks)] * n_elements
        for idx, block in enumerate(page.blocks):
            self.first_block[block.element] = min(self.first_block[block.element], idx)
            self.chars[block.element] += len(block.text)
            self.prose[block.element] += len(block.text) * (1 - block.link_share)
            self.blocks[block.element] += 1
            self.headlines[block.element] += self._tag_of(block) == "h1"
        for idx in range(n_elements - 1, 0, -1):
            parent = page.elements[idx].parent
            for totals in (self.chars, self.prose, self.blocks, self.headlines):
                totals[parent] += totals[idx]
            self.last[parent] = max(self.last[parent], self.last[idx])
            self.first_block[parent] = min(
                self.first_block[parent], self.first_block[idx]
            )

    def _inherit(self) -> None:
        self.ancestors, self.parts = [frozenset()], [frozenset()]
        self.nearest, self.container, self.hinted, self.hints = [None], [0], [0], {}
        for idx, element in enumerate(self.elements[1:], 1):
            parent = element.parent
            section, hint = _infer_section_from_names(
                element, in_content=self.nearest[parent] in CONTENT_SECTIONS
            )
            # An element with the headline and most of the prose is a page wrapper, whatever its name.
            may_be_wrapper = self.headlines[idx] or (
                section == "form" and self.blocks[idx] > 5
            )
            if may_be_wrapper and self._prose_share(idx) > 0.6:
                section = section if section in CONTENT_SECTIONS else None
                hint = None
            self.hints[idx] = hint
            self.hinted.append(idx if hint else self.hinted[parent])
            tags = self.ancestors[parent]
            sections = self.parts[parent]
            self.ancestors.append(
                tags | {element.tag} if element.tag in STRUCTURE_TAGS else tags
            )
            self.parts.append(sections | {section} if section else sections)
            self.nearest.append(section or self.nearest[parent])
            is_container = element.box == idx and element.tag not in TEXT_TAGS
            self.container.append(idx if is_container else self.container[parent])

    def _find_core(self, candidates: list[Block]) -> int | None:
        """Return the container with the most prose directly in it or one level down."""
        weights: Counter = Counter()
        for block in candidates:
            prose_chars = len(block.text) * (1 - block.link_share)
            container = self.container[block.element]
            parent_container = self.container[self.elements[container].parent]
            is_paragraph = (
                self.blocks[container] == 1 and self._tag_of(block) not in TEXT_TAGS
            )
            if self._lies_in_signed(block) or self.hinted[container]:
                prose_chars /= 4
            weights[container] += prose_chars
            weights[parent_container] += prose_chars * (0.9 if is_paragraph else 0.4)
        return max(
            weights,
            key=lambda c: weights[c] * (1 + bool(self.headlines[c])),
            default=None,
        )

    def _find_story(self, candidates: list[Block]) -> tuple[int | None, int | None]:
        """Return the smallest element containing a headline plus other text, and that headline."""
        story_roots = [0]
        for idx, element in enumerate(self.elements[1:], 1):
            story_roots.append(
                idx if self.blocks[idx] > 1 else story_roots[element.parent]
            )
        for tag, min_share in (("h1", 0.1), ("h2", 0.3)):
            titles = (
                b.element
                for b in candidates
                if self._tag_of(b) == tag and not b.link_share
            )
            matches = [(story_roots[title], title) for title in titles]
            if matches := [
                pair for pair in matches if self._prose_share(pair[0]) > min_share
            ]:
                # The site title's container spans the whole page, so prefer a later, nested headline.
                innermost = [
                    a
                    for a, b in pairwise(matches)
                    if not a[0] < b[0] <= self.last[a[0]]
                ]
                return max(
                    [*innermost, matches[-1]], key=lambda pair: self.prose[pair[0]]
                )
        return self.core, None

    def _side_of(self, region_idx: int | None, element_idx: int) -> str:
        if region_idx is None:
            return "none"
        return (
            "before"
            if element_idx < region_idx
            else "in" if element_idx <= self.last[region_idx] else "after"
        )

    def _is_link_list(self, element_idx: int) -> bool:
        parent = self.elements[self.elements[element_idx].box].parent
        return self.prose[parent] < 0.4 * self.chars[parent]

    def _is_repeated(self, element_idx: int) -> bool:
        element = self.elements[element_idx]
        n_matching = self.shapes[element.parent, element.tag, element.names]
        return self.blocks[element_idx] > 1 and n_matching > 1

    def _role_of(self, element_idx: int) -> str:
        sections = self.parts[element_idx]
        return (
            "furniture"
            if sections - CONTENT_SECTIONS
            else "content" if sections else "unnamed"
        )

    def _lies_in_signed(self, block: Block) -> bool:
        container = self.container[block.element]
        return self._is_signed(container) or self._is_signed(
            self.elements[container].parent
        )

    def _is_signed(self, element_idx: int) -> bool:
        """Return whether an element looks like a user comment: short text starting with a name."""
        first_block = self.page.blocks[self.first_block[element_idx]]
        is_name = (
            len(first_block.text) < 40
            and first_block.text[-1] not in SENTENCE_TERMINATORS
        )
        is_title = self._tag_of(first_block) in ("h1", "h2", "h3", "td", "th", "li")
        return is_name and not is_title and 1 < self.blocks[element_idx] <= 5

    def _prose_share(self, element_idx: int) -> float:
        return self.prose[element_idx] / max(self.prose[0], 1)

    def _tag_of(self, block: Block) -> str:
        return self.elements[self.elements[block.element].box].tag
