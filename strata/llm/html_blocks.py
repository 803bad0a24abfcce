"""Parse HTML into blocks of visible text with structural metadata."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main nav section td".split()
)
_OPTIONAL_END_TAGS = set("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _OPTIONAL_END_TAGS
    | set(
        """address blockquote br caption details dl fieldset figcaption figure hr menu ol p pre summary
    table ul""".split()
    )
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)

# Keywords in a class, id or role attribute that indicate non-article content.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    widget""".split()
)


@dataclass
class Page:
    """A parsed page: parallel per-block lists in document order, plus element block ranges.

    A block's *slot* is a hash of its tag and class path, which identifies its template position.
    Its *parent* identifies the container enclosing the element that holds its text.
    ``furniture`` holds the block ranges of boilerplate elements such as menus and ads.
    """

    texts: list[str] = field(default_factory=list)
    slots: list[int] = field(default_factory=list)
    is_link: list[bool] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    titles: list[int] = field(default_factory=list)
    subheadings: list[int] = field(default_factory=list)
    containers: list[range] = field(default_factory=list)
    furniture: list[range] = field(default_factory=list)
    articles: list[range] = field(default_factory=list)
    mains: list[range] = field(default_factory=list)


class _Element(NamedTuple):
    tag: str
    role: str
    first_block: int
    slot: int
    parent: int
    container: int
    is_muted: bool


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed tags and unmatched closing tags."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"], position)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._page = Page()
        self._stack = [_Element("", "", 0, 0, 0, 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].is_muted:
            self._parts.append(_decode_entities(raw))
            if self._open_tags["a"]:
                self._link_chars += len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str, position: int) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.close("p")
        if tag in _OPTIONAL_END_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        role, label = _classify_element(tag, attributes)
        outer = self._stack[-1]
        if tag == "header" and not (
            self._open_tags["article"] or self._open_tags["main"]
        ):
            role = "furniture"
        if tag == "article" and self._open_tags["article"]:
            role = "furniture"
        element = _Element(
            tag,
            role,
            first_block=len(self._page.texts),
            slot=xxh3_64_intdigest(label, outer.slot) if is_block else outer.slot,
            parent=outer.container if is_block else outer.parent,
            container=position if tag in _CONTAINER_TAGS else outer.container,
            is_muted=outer.is_muted
            or role == "hidden"
            or (role == "furniture" and not is_block),
        )
        self._stack.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._pop().tag != tag:
            pass

    def finish(self) -> Page:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        self._page.containers.append(range(len(self._page.texts)))
        return self._page

    def _pop(self) -> _Element:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element, page = self._stack.pop(), self._page
        self._open_tags[element.tag] -= 1
        blocks = range(element.first_block, len(page.texts))
        if blocks and element.tag in _CONTAINER_TAGS:
            page.containers.append(blocks)
        if blocks and element.role and not element.is_muted:
            role_spans = {
                "furniture": page.furniture,
                "article": page.articles,
                "main": page.mains,
            }
            role_spans[element.role].append(blocks)
        return element

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            page, element = self._page, self._stack[-1]
            if self._open_tags["h1"]:
                page.titles.append(len(page.texts))
            elif any(map(self._open_tags.get, _HEADING_TAGS)):
                page.subheadings.append(len(page.texts))
            page.texts.append(text)
            page.slots.append(element.slot)
            page.is_link.append(3 * self._link_chars > 2 * len(text))
            page.parents.append(element.parent)
        self._parts, self._link_chars = [], 0


def _decode_entities(raw: str) -> str:
    """Decode HTML entities. Overlong numeric ones are truncated, as they are invalid anyway."""
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw)) if "&" in raw else raw
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's role (empty if it has none) and its label in the slot path."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids: they are generated from the heading text and may contain any keyword.
    hint_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    hint_text = " ".join(attrs.get(name, "") for name in hint_attrs)
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)]
    label = " ".join([tag, *words])
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        return "hidden", label
    if (
        tag in _BOILERPLATE_TAGS
        or tag not in ("html", "body")
        and _BOILERPLATE_KEYWORDS & set(words)
    ):
        return "furniture", label
    if "article" in (tag, attrs.get("role")):
        return "article", label
    return "main" if "main" in (tag, attrs.get("role")) else "", label
