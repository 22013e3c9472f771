"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Cue(IntEnum):
    """An element's semantic role, inferred from its tag and attributes."""

    NONE = 0
    ARTICLE = 1
    MAIN = 2
    TITLE = 3
    HEADER = 4
    CLUTTER = 5
    COMMENTS = 6


class Node(NamedTuple):
    parent: int
    depth: int
    cue: int = Cue.NONE
    is_paragraph: bool = False
    text: str = ""
    n_link_chars: int = 0


_PARAGRAPH_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    """address article aside caption center details dialog div dl fieldset figure footer form
    header hgroup hr legend main menu nav ol section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button iframe noscript script select style svg template textarea title video".split()
)
# Open elements implicitly closed by each start tag. Any other block tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_TAG_CUES = {
    "article": Cue.ARTICLE,
    "main": Cue.MAIN,
    "h1": Cue.TITLE,
    "header": Cue.HEADER,
    **dict.fromkeys(["aside", "dialog", "footer", "form", "menu", "nav"], Cue.CLUTTER),
}
# Keywords matched against the class, id and role attributes.
_WORD_CUES = {
    "header": Cue.HEADER,
    **dict.fromkeys(
        """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
        breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer
        foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
        pagination popup promo recommended related search share sharing side sidebar signup social
        sponsor sponsored subscribe toolbar topbar trending widget""".split(),
        Cue.CLUTTER,
    ),
    **dict.fromkeys(
        "comment comments discussion replies reply respond".split(), Cue.COMMENTS
    ),
}
# Modifier classes such as has-sidebar and tag-cookies do not describe the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# References with thousands of digits exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
# Prefilter that matches every page where `_classify_element` finds an article or main element,
# with some false positives.
ARTICLE_MARKUP_PATTERN = r"(?i)<article|<main|role|itemprop"


def _classify_element(tag: str, attributes: list[tuple[str, str | None]]) -> Cue:
    cue = _TAG_CUES.get(tag, Cue.NONE)
    if not attributes:
        return cue
    values = {name: value or "" for name, value in attributes}
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return Cue.CLUTTER
    if values.get("role") == "article" or values.get("itemprop") == "articleBody":
        cue = Cue.ARTICLE
    elif values.get("role") == "main":
        cue = Cue.MAIN
    names = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    return max(
        [
            cue,
            *(_WORD_CUES.get(word.lower(), cue) for word in _NAME_WORD.findall(names)),
        ]
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(parent=0, depth=0)]
        self._open, self._n_open = [("", 0)], Counter()
        self._unseen: list[str] = []
        self._parts: list[str] = []
        self._n_link_chars, self._in_link = 0, False

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            n_link_chars = min(self._n_link_chars, len(text))
            parent, depth = self._open[-1][1], len(self._open)
            self.nodes.append(Node(parent, depth, text=text, n_link_chars=n_link_chars))
        self._parts, self._n_link_chars = [], 0

    def _end_element(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        if tag in _NON_CONTENT_TAGS:
            self._unseen.append(tag)
        if self._unseen or tag in ("html", "head", "body"):
            return
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        cue = _classify_element(tag, attrs)
        if tag not in _BLOCK_TAGS:
            # Treat an inline element as a block if it has a cue and is outside running text.
            in_text = self._parts or self.nodes[self._open[-1][1]].is_paragraph
            if not cue or in_text:
                return
        self._end_block()
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, {"p"}):
            self._end_element()
        if tag not in _VOID_TAGS:
            self.nodes.append(
                Node(self._open[-1][1], len(self._open), cue, tag in _PARAGRAPH_TAGS)
            )
            self._open.append((tag, len(self.nodes) - 1))
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if self._unseen:
            if tag in _NON_CONTENT_TAGS and tag in self._unseen:
                while self._unseen.pop() != tag:
                    pass
            return
        if tag in ("a", "li", "p"):
            self._in_link = False
        if self._n_open[tag]:
            self._end_block()
            while self._end_element() != tag:
                pass

    def handle_data(self, data):
        if not self._unseen and (self._parts or not data.isspace()):
            self._parts.append(data)
            self._n_link_chars += len(data) * self._in_link

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` sections as browsers do. The base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()


def parse_page(html: str) -> list[Node]:
    """Parse `html` into nodes in document order. The first node is the root and is its own parent.

    Within a text block, character references are decoded, and whitespace and ``<br>`` collapse to
    a single space. Non-content elements such as scripts, styles and form controls are skipped.
    """
    builder = _TreeBuilder()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    builder.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.nodes
