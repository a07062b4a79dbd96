"""Parse possibly malformed HTML into the leaf text blocks of its element tree.

The parser runs in linear time and uses no recursion, so neither deep nesting nor missing end tags
can stall a task.
"""

import html
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field

# HTML tags grouped by layout and parsing behavior.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No valid code point has this many digits, and Python refuses to parse very long integers.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``box`` is the index of its nearest block-level ancestor, or of itself."""

    tag: str
    names: str = ""
    parent: int = 0
    box: int = 0
    in_link: bool = False
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, and the innermost element that contains all of it."""

    text: str
    link_share: float
    element: int


@dataclass
class Page:
    """Elements and blocks in document order. Element 0 is the root; parents precede children."""

    elements: list[Element] = field(default_factory=lambda: [Element("root")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML into visible text blocks, decoding entities and collapsing whitespace."""
    builder, pos = _PageBuilder(), 0
    while match := MARKUP_PATTERN.search(source, pos):
        builder.add_text(source[pos : match.start()])
        tag = (match["tag"] or "").lower()
        pos = match.end()
        if match["end"]:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS and not match["attributes"].endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(source, pos)
            pos = end_match.start() if end_match else len(source)
        elif tag:
            builder.open(tag, match["attributes"])
    builder.add_text(source[pos:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self.stack = [0]
        self.open_tags: Counter = Counter()
        self.pieces: list[str] = []
        self.chars = self.link_chars = 0
        self.holder = 0

    def add_text(self, raw_text: str) -> None:
        if not raw_text or (current := self.page.elements[self.stack[-1]]).hidden:
            return
        text = html.unescape(_shorten_char_refs(raw_text))
        self.pieces.append(text)
        if n_chars := len(text.strip()):
            self.holder = (
                self._nearest_open(self.holder) if self.chars else self.stack[-1]
            )
            self.chars += n_chars
            self.link_chars += n_chars * current.in_link

    def open(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        if tag in BLOCK_TAGS:
            while (block_tag := elements[elements[self.stack[-1]].box].tag) == "p" or (
                block_tag in IMPLICIT_END_TAGS.get(tag, ())
            ):
                self.close(block_tag)
            self._break_if_shown()
        if tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS | {"a"}
        ):
            return
        attrs = {
            name.lower(): "".join(groups)
            for name, *groups in ATTRIBUTE_PATTERN.findall(attributes)
        }
        parent = elements[self.stack[-1]]
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        element = Element(
            tag,
            names=" ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            ),
            parent=self.stack[-1],
            box=len(elements) if tag in BLOCK_TAGS else parent.box,
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            hidden=parent.hidden
            or tag in NON_TEXT_TAGS
            or (is_hidden and tag not in ("html", "body")),
        )
        self.stack.append(len(elements))
        self.open_tags[tag] += 1
        elements.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        elements = self.page.elements
        if not self.open_tags[tag]:
            return
        while True:
            innermost = elements[self.stack[-1]]
            # A misplaced inline end tag must not close the enclosing block.
            if (
                innermost.tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and not innermost.hidden
            ):
                return
            self.open_tags[elements[self.stack.pop()].tag] -= 1
            if innermost.tag == tag:
                break
        if tag in BLOCK_TAGS:
            self._break_if_shown()

    def end_block(self) -> None:
        if self.chars:
            text = " ".join("".join(self.pieces).split())
            self.page.blocks.append(
                Block(text, self.link_chars / self.chars, self.holder)
            )
        self.pieces, self.chars, self.link_chars = [], 0, 0

    def _break_if_shown(self) -> None:
        if not self.page.elements[self.stack[-1]].hidden:
            self.end_block()

    def _nearest_open(self, element_idx: int) -> int:
        """Return ``element_idx`` if it is still open, otherwise its nearest open ancestor."""
        return self.stack[bisect_right(self.stack, element_idx) - 1]


def _shorten_char_refs(raw_text: str) -> str:
    return (
        OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", raw_text)
        if "&#" in raw_text
        else raw_text
    )
