"""A lenient HTML parser that builds a tree of block elements and their text."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that can repeat any number of times. Siblings with the same label share a node.
REPEATING_TAGS = {
    "p",
    "li",
    "dt",
    "dd",
    "pre",
    "blockquote",
    "figcaption",
    *HEADING_TAGS,
}
# Page layout elements.
CONTAINER_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "tr",
    "td",
}
# Tags, and words in a class, id or role, that mark boilerplate rather than main content.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_WORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *("breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation", "pagination"),
    *("complementary", "related", "share", "sidebar", "social", "widget"),
    *("contentinfo", "copyright", "footer", "header", "masthead"),
    *("alert", "consent", "cookie", "cookies", "dialog", "modal", "notice", "popup"),
    *("login", "newsletter", "search", "signup", "subscribe"),
    *("comment", "comments", "replies", "reply"),
}

_BLOCK_TAGS = {
    *REPEATING_TAGS,
    *CONTAINER_TAGS,
    *BOILERPLATE_TAGS,
    *("address", "caption", "details", "dl", "fieldset", "figure", "hgroup"),
    *("ol", "summary", "tfoot", "th", "thead", "ul"),
}
_NON_CONTENT_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "select",
    "svg",
    "template",
    "video",
}
_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = {
    *("html", "head", "body"),
    *(
        "area",
        "base",
        "col",
        "embed",
        "img",
        "input",
        "link",
        "meta",
        "source",
        "track",
        "wbr",
    ),
}
# The open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
}

# Deeper or wider trees are flattened, which bounds the cost of aligning them and loses no text.
_MAX_DEPTH = 120
_MAX_CHILDREN = 40

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|textarea|title)(?![\w-]).*?(?:</(?P=raw)[^>]*>?|\Z)
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class TextBlock(NamedTuple):
    """A run of text with its index in document order and its count of characters inside links."""

    number: int
    text: str
    link_chars: int


class Label(NamedTuple):
    """An element's alignment key: its tag, its class, id and role words, and a boilerplate flag."""

    tag: str
    names: frozenset[str] = frozenset()
    is_furniture: bool = False


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or merged siblings with the same label, and its direct text content."""

    label: Label
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and all its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    is_unseen: bool = False
    is_link: bool = False


def parse(page: str) -> Node:
    """Parse an HTML page into a tree, skipping scripts, styles, comments and hidden content."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(page):
        start, end = markup.span()
        if start > position:
            builder.add_text(page[position:start])
        position = end
        _, slash, tag, attributes = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node(Label("body"))
        self._open = [_OpenElement("", self.root)]
        self._pieces: list[str] = []
        self._link_chars = self._blocks = 0

    def add_text(self, text: str) -> None:
        if self._open[-1].is_unseen:
            return
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        self._link_chars += len(text) * self._open[-1].is_link

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            block = TextBlock(self._blocks, text, min(self._link_chars, len(text)))
            self._open[-1].node.blocks.append(block)
            self._blocks += 1
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS or (
            tag in _NON_CONTENT_TAGS and attributes.endswith("/")
        ):
            return
        if tag in _BREAK_TAGS:
            return self.end_block()
        label, is_hidden = _classify_element(
            tag, _parse_label_attributes(attributes) if attributes else ()
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                parent_tag := self._open[-1].node.label.tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._open.pop()
        if len(self._open) >= _MAX_DEPTH:
            return
        _, node, is_parent_hidden, is_link = self._open[-1]
        if tag in _BLOCK_TAGS:
            node = _child(node, label)
        else:
            is_hidden |= tag in _NON_CONTENT_TAGS or (
                label.is_furniture and node.label.tag != "pre"
            )
        self._open.append(
            _OpenElement(
                tag, node, is_parent_hidden or is_hidden, is_link or tag == "a"
            )
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            if (
                tag not in _BLOCK_TAGS
                and tag not in _NON_CONTENT_TAGS
                and self._open[depth].tag in _BLOCK_TAGS
            ):
                return


def _child(parent: Node, label: Label) -> Node:
    at_child_limit = len(parent.children) >= _MAX_CHILDREN
    if at_child_limit:
        label = Label(label.tag, is_furniture=label.is_furniture)
    if at_child_limit or label.tag in REPEATING_TAGS:
        for sibling in reversed(parent.children):
            if sibling.label == label:
                return sibling
    parent.children.append(Node(label))
    return parent.children[-1]


def _parse_label_attributes(attributes: str) -> tuple[tuple[str, str], ...]:
    """Extract the class, id, role and hidden attributes, treating ``display:none`` as hidden."""
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    if "display:none" in values.get("style", "").replace(" ", ""):
        values["hidden"] = ""
    return tuple(
        item for item in values.items() if item[0] in ("class", "id", "role", "hidden")
    )


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: tuple[tuple[str, str], ...]
) -> tuple[Label, bool]:
    """Return an element's label and whether it is hidden."""
    values = dict(attributes)
    names = frozenset(re.findall("[a-z]+", " ".join(values.values())))
    has_boilerplate_name = tag not in ("main", "h1") and not names.isdisjoint(
        BOILERPLATE_WORDS
    )
    return (
        Label(tag, names, tag in BOILERPLATE_TAGS or has_boilerplate_name),
        "hidden" in values,
    )
