"""Parse possibly malformed HTML into a tree of blocks and their text, in linear time."""

import html
import re
from collections import Counter
from enum import IntEnum, IntFlag, auto
from typing import NamedTuple

from millrace.llm.crf import BOILERPLATE, CONTENT, UNKNOWN

# In a labelled page, this attribute applies to an element and all its descendants.
LABEL_ATTRIBUTE = "data-main-text"
_LABELS = {"yes": CONTENT, "no": BOILERPLATE}


class NodeKind(IntEnum):
    """A node's category, derived from its tag."""

    ROOT = auto()
    BOX = auto()
    INLINE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    SURROUND = auto()
    CONTROL = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    ITEM = auto()
    CELL = auto()


class NodeHint(IntFlag):
    """Hints about a node's role, derived from its attributes."""

    CONTENT = auto()
    HEADER = auto()
    SURROUND = auto()


_TAGS_BY_KIND = {
    NodeKind.BOX: "div section center address details hgroup",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.HEADER: "header",
    NodeKind.SURROUND: "nav menu aside footer dialog search",
    NodeKind.CONTROL: "form fieldset legend label button select option",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 summary",
    NodeKind.PARAGRAPH: "p pre blockquote figcaption caption",
    NodeKind.LIST: "ul ol dl table thead tbody tfoot tr figure",
    NodeKind.ITEM: "li dt dd",
    NodeKind.CELL: "td th",
}
# Words that authors commonly use in class, id and role attributes.
_HINT_WORDS = {
    NodeHint.CONTENT: "article articlebody body content entry main post prose story text",
    NodeHint.HEADER: "head header",
    NodeHint.SURROUND: """
        nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
        masthead banner logo footer foot contentinfo copyright legal colophon disclaimer
        sidebar side aside rail complementary widget related recommended trending popular teaser
        cookie cookies consent gdpr notice alert popup modal overlay dialog paywall
        ad ads adv advert adverts advertisement advertising adslot sponsor sponsored promo
        form search login signup subscribe subscription newsletter share sharing social tags
        comment comments commentlist reply replies respond responses discussion disqus
    """,
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}

_LINE_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = set(
    "html head body area base col embed img input link meta source track wbr".split()
)
_HIDDEN_TAGS = {"svg", "template", "object", "video", "audio", "canvas", "datalist"}
# The open elements that each start tag implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP_PATTERN = re.compile(
    r"""
      <!(?=--) .*? (?:-->|\Z)
    | <[!?] [^>]*+ >?
    | <(script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?:</\1\b[^>]*+>?|\Z)
    | <(/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A modifier class like "has-sidebar" describes an element's context, not its own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    parent: int
    depth: int
    kind: int
    hints: int
    label: int


class TextSegment(NamedTuple):
    node: int
    in_link: bool
    value: str


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block: int
    in_link: bool
    is_shown: bool


_BREAK = TextSegment(0, False, " ")


class Page:
    """A parsed page: its ``nodes``, parents first, and its ``texts`` in document order.

    Block elements become nodes, as do inline elements with a label or a boilerplate hint. Character
    references are decoded and a space is inserted at every block boundary. Scripts, styles,
    comments and hidden elements produce no text.
    """

    def __init__(self, markup: str):
        self.nodes = [Node(-1, 0, NodeKind.ROOT, 0, UNKNOWN)]
        self.texts = [_BREAK]
        self._open = [_OpenElement("", 0, 0, False, True)]
        self._open_tags: Counter[str] = Counter()
        leading_text, *parts = _MARKUP_PATTERN.split(markup)
        self._add_text(leading_text)
        for closing_slash, tag, attributes, text in zip(
            *(parts[group::5] for group in range(1, 5))
        ):
            tag = tag and tag.lower()
            if tag in _LINE_BREAK_TAGS:
                self.texts.append(_BREAK)
            elif closing_slash:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
            if text:
                self._add_text(text)

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_shown:
            decoded = (
                html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.texts.append(TextSegment(element.node, element.in_link, decoded))

    def _start(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag)
        if tag == "body":
            self.nodes[0] = self.nodes[0]._replace(
                label=_parse_attributes(attributes, kind)[1]
            )
        if tag in _IGNORED_TAGS or (
            not kind and tag != "a" and attributes.endswith("/")
        ):
            return
        if kind:
            self.texts.append(_BREAK)
            self._end_implied(tag)
        hints, label, is_visible = _parse_attributes(attributes, kind)
        parent = self._open[-1]
        node = parent.node
        block = len(self._open) if kind else parent.block
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        if (
            kind
            or label != UNKNOWN
            or (hints and hints & NodeHint.SURROUND and not in_code)
        ):
            depth = self.nodes[node].depth + 1
            self.nodes.append(Node(node, depth, kind or NodeKind.INLINE, hints, label))
            node = len(self.nodes) - 1
        is_visible = is_visible and parent.is_shown and tag not in _HIDDEN_TAGS
        self._open.append(
            _OpenElement(tag, node, block, parent.in_link or tag == "a", is_visible)
        )
        self._open_tags[tag] += 1

    def _end_implied(self, tag: str) -> None:
        while True:
            block_tag = self._open[self._open[-1].block].tag
            ends_paragraph = block_tag == "p" and tag not in (
                "button",
                "label",
                "select",
            )
            if not ends_paragraph and block_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self._end(block_tag)

    def _end(self, tag: str) -> None:
        """Close an element and its open descendants; an inline tag never closes a block."""
        is_block = tag in _KIND_BY_TAG
        if is_block:
            self.texts.append(_BREAK)
        while self._open_tags[tag] and (
            is_block or self._open[-1].tag not in _KIND_BY_TAG
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _parse_attributes(attributes: str, kind: NodeKind | None) -> tuple[int, int, bool]:
    """Return an element's hints, its label, and whether it is visible."""
    if not attributes:
        return 0, UNKNOWN, True
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if kind in (NodeKind.TITLE, NodeKind.HEADING):
        # A heading's id is usually a slug of its text, so it does not indicate the heading's role.
        values.pop("id", None)
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    words = _NAME_PART_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    hints = sum({_HINT_BY_WORD.get(word.lower(), 0) for word in words})
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return hints, _LABELS.get(values.get(LABEL_ATTRIBUTE), UNKNOWN), not is_hidden
