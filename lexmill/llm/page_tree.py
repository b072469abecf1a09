"""Lenient, linear-time parsing of a web page into a tree of layout elements and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags, grouped by how the parser handles them.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ROOT_TAGS = frozenset("body head html".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
LAYOUT_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main
    menu nav ol search section table td ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote br caption dd dt figcaption hr legend li p pre summary th tr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer disqus footer gdpr login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo promotion recommended related replies
    reply respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Generic suffixes that do not change the meaning of a boilerplate word, as in "comments-area".
CONTAINER_WORDS = frozenset(
    """area articles bar block box buttons container content form items links list panel posts
    section slot stories thread wrap wrapper""".split()
)
# Class names that describe an element's features or topic rather than its role.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with)[-_]")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Element:
    """A layout element, or a paragraph with a label (its class, id and role values).

    ``path`` hashes the element's position in the tree, so it matches across pages of a site.
    ``is_furniture`` flags boilerplate.
    """

    tag: str
    label: str
    parent: int
    path: int
    is_furniture: bool = False
    has_title: bool = False
    children: Counter = field(default_factory=Counter)

    @property
    def is_header(self) -> bool:
        """Whether this is a header. Page headers are boilerplate; article headers hold titles."""
        return self.tag == "header" or "header" in self.label.lower()


class Block(NamedTuple):
    """A text block with the index of its element and its number of link characters."""

    element: int
    text: str
    link_chars: int


class PageTree(NamedTuple):
    """A parsed page: elements in topological order (root first) and blocks in document order."""

    elements: list[Element]
    blocks: list[Block]

    def branch_totals(self, values: list[float]) -> list[float]:
        """Sum per-element values over each element's subtree, including the element itself."""
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def by_element(self, values: Iterator[float]) -> list[float]:
        """Sum per-block values by the element that directly contains each block."""
        sums = [0] * len(self.elements)
        for block, value in zip(self.blocks, values):
            sums[block.element] += value
        return sums


def parse_page(source: str, site: str) -> PageTree:
    """Parse HTML into a tree, skipping scripts, styles, comments, controls and hidden content."""
    builder, pos = _TreeBuilder(site), 0
    while match := MARKUP_PATTERN.search(source, pos):
        builder.add_text(source[pos : match.start()])
        pos, (closing, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS and not _is_self_closing(attributes):
            end_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                source, pos
            )
            pos = end_tag.start() if end_tag else len(source)
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(source[pos:])
    builder.end_block()
    return PageTree(builder.elements, builder.blocks)


def hash_int64(text: str, seed: int = 0) -> int:
    """Return a hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class _OpenElement(NamedTuple):
    tag: str
    element: int
    muted: bool


class _TreeBuilder:
    def __init__(self, site: str):
        self.elements = [Element("body", "", -1, hash_int64(site))]
        self.blocks = []
        self._stack = [_OpenElement("", 0, False)]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0
        self._in_link = self._in_code = False

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].muted:
            self._pieces.append(_unescape_html(text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(self._stack[-1].element, text, link_chars))
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, source: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(source)
        }
        is_block = tag in LAYOUT_TAGS or tag in PARAGRAPH_TAGS
        if is_block:
            self._end_implied(tag)
        if (
            tag in VOID_TAGS
            or tag in ROOT_TAGS
            or (_is_self_closing(source) and tag != "a")
        ):
            return
        label = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        # Inside code, classes such as "comment" are syntax highlighting, not boilerplate.
        is_code_markup = not is_block and (self._in_code or self._open["pre"] > 0)
        is_boilerplate = not is_code_markup and _is_boilerplate(tag, attributes)
        _, element, skip_text = self._stack[-1]
        skip_text |= (
            tag in NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and not is_block)
        )
        if tag == "a":
            self._in_link = "href" in attributes
        self._in_code |= tag == "code"
        if tag in LAYOUT_TAGS or (is_block and label and tag not in HEADING_TAGS):
            element = self._add_element(tag, label, element, is_boilerplate)
        self.elements[element].has_title |= tag == "h1" and not skip_text
        if is_block or skip_text:
            self._stack.append(_OpenElement(tag, element, skip_text))
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a" or tag in LAYOUT_TAGS or tag in ("p", "li"):
            self._in_link = False
        if tag in LAYOUT_TAGS or tag in ("code", "p", "li", "pre"):
            self._in_code = False
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()

    def _end_implied(self, tag: str) -> None:
        while (
            self._stack[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())) and tag != "br"
        ):
            self._pop()
        if not self._stack[-1].muted:
            self.end_block()

    def _pop(self) -> str:
        if not self._stack[-1].muted:
            self.end_block()
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag

    def _add_element(
        self, tag: str, label: str, parent_index: int, is_boilerplate: bool
    ) -> int:
        """Append an element and return its index.

        The path hash numbers siblings with the same tag and label. Digits in labels are ignored
        because they often vary between pages.
        """
        sibling_key = f"{tag} {re.sub(r'[0-9]+', '', label)}"
        parent = self.elements[parent_index]
        parent.children[sibling_key] += 1
        path = hash_int64(f"{sibling_key} {parent.children[sibling_key]}", parent.path)
        self.elements.append(Element(tag, label, parent_index, path, is_boilerplate))
        return len(self.elements) - 1


def _unescape_html(text: str) -> str:
    """Decode character references, truncating numeric ones to avoid ``int``'s digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted value such as a URL."""
    return attributes.endswith("/") and all(
        match.end() < len(attributes)
        for match in ATTRIBUTE_PATTERN.finditer(attributes)
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element's tag, class, id or role marks it as boilerplate.

    Section ids are often derived from the heading (e.g. "social-history"), so only their last
    non-container word is checked.
    """
    if tag in BOILERPLATE_TAGS or not attributes:
        return tag in BOILERPLATE_TAGS
    classes, ids, roles = (
        _tokenize_names(attributes.get(name)) for name in ("class", "id", "role")
    )
    if tag == "section":
        ids = [word for word in ids if word not in CONTAINER_WORDS][-1:]
    return not BOILERPLATE_WORDS.isdisjoint(classes + ids + roles)


def _tokenize_names(names: str | None) -> list[str]:
    if not names:
        return []
    relevant_names = " ".join(
        name for name in names.split() if not DESCRIPTIVE_CLASS_PATTERN.search(name)
    )
    return [word.lower() for word in NAME_WORD_PATTERN.findall(relevant_names)]


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes
        and HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return has_hidden_style or "hidden" in attributes
