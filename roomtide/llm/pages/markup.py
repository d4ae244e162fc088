"""HTML parsing that strips markup and produces one line of text per block, regardless of source formatting."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Block-level elements: text structure tags and layout containers.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {"p", "blockquote", "pre"}
_PROSE = PARAGRAPHS | set(
    "address caption dd details dl dt figcaption figure hgroup li ol summary table th tr ul".split()
)
_FRAMES = {"article", "center", "div", "main", "section", "td"}
# Tags, roles and class or id keywords that mark an element as boilerplate.
_INLINE_FURNITURE = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "video",
}
_FURNITURE_TAGS = _INLINE_FURNITURE | set(
    "aside dialog fieldset footer form header menu nav search template".split()
)
_FURNITURE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = _PROSE | _FRAMES | _FURNITURE_TAGS - _INLINE_FURNITURE | {"hr"}
# Open elements, besides paragraphs, that each start tag implicitly closes when their end tag is omitted.
_ENDS_OPEN = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>?(?P<body>.*?)(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
    |<[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar, tag-social or comments-open describe the content, not the element's role.
_DESCRIPTION = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\b[a-z]+[-_](?:open|closed|enabled|disabled)\b"
)
# A trailing slash in an unquoted attribute value is part of that value.
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# A line with at least this many links and no unlinked words is navigation, regardless of its element.
_MENU_LINKS = 3


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines ``first`` to ``end`` (exclusive). Only block elements have a ``parent``."""

    tag: str
    name: str = ""
    is_furniture: bool = False
    parent: Element | None = None
    first: int = 0
    end: int = 0
    has_blocks: bool = False

    @property
    def is_frame(self) -> bool:
        """Whether this is a layout container. Single-line table cells and unnamed wrappers count as paragraphs."""
        is_explicit_container = self.tag == "section" or (
            bool(self.name) and self.tag != "td"
        )
        return self.tag not in _PROSE and (
            is_explicit_container or self.end - self.first > 1
        )

    def outward(self) -> Iterator[Element]:
        """Yield this element and its block ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Line(NamedTuple):
    """A block's text, its unlinked character count, its element, and whether it consists only of links."""

    text: str
    length: int
    element: Element
    is_link_row: bool


def _plain(source: str) -> str:
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", source)) if "&" in source else source


def _described(tag: str, raw_attrs: str) -> Element:
    if not raw_attrs:
        return Element(tag, is_furniture=tag in _FURNITURE_TAGS)
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    # Skip keyword matching for headings: their ids and classes reflect the topic, which may be cookies or menus.
    label_attrs = () if tag in HEADINGS else ("class", "id", "role", "itemprop")
    labels = _DESCRIPTION.sub("", " ".join(attrs.get(name, "") for name in label_attrs))
    is_boilerplate = (
        tag in _FURNITURE_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or (
            tag not in HEADINGS
            and attrs.get("aria-label", "").lower() in _FURNITURE_WORDS
        )
        or bool(_INVISIBLE.search(attrs.get("style", "")))
        or not _FURNITURE_WORDS.isdisjoint(map(str.lower, _NAME_WORD.findall(labels)))
    )
    name = (
        attrs.get("href", "")
        if tag == "a"
        else attrs.get("class") or attrs.get("id", "")
    )
    return Element(tag, name, is_boilerplate)


class Page:
    """A parsed HTML page with its ``title``, text ``lines`` and block ``elements``. Tolerates malformed HTML."""

    def __init__(self, source: str):
        self.title = ""
        self.lines = []
        self.elements = [Element("")]
        self._block = self.elements[0]
        self._open = []
        self._open_tags = Counter()
        self._pieces = []
        self._links = {}
        self._link = None
        self._hiding = None
        position, after_break = 0, False
        for token in _MARKUP.finditer(source):
            if text := source[position : token.start()]:
                self._add(text)
                after_break = after_break and text.isspace()
            position = token.end()
            tag = (token["tag"] or "").lower()
            if tag == "br":
                self._add(" ")
                if after_break:
                    self._end_line()
            elif token["end"]:
                self._close(tag)
            elif tag and tag not in ("html", "head", "body"):
                self._start(tag, token["attributes"])
            elif (token["raw"] or "").lower() == "title":
                self.title = self.title or " ".join(_plain(token["body"]).split())
            after_break = tag == "br"
        self._add(source[position:])
        self._end_line()
        for element in [*self._open, self.elements[0]]:
            element.end = len(self.lines)

    def _add(self, source: str) -> None:
        if not self._hiding:
            self._pieces.append(_plain(source))
            if self._link:
                self._links[len(self._pieces) - 1] = self._link

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            linked_chars = sum(
                len(" ".join(self._pieces[index].split())) for index in self._links
            )
            unlinked = (
                fragment
                for index, fragment in enumerate(self._pieces)
                if index not in self._links
            )
            is_link_row = len(set(self._links.values())) >= _MENU_LINKS and not any(
                map(str.isalnum, "".join(unlinked))
            )
            self.lines.append(
                Line(text, max(len(text) - linked_chars, 0), self._block, is_link_row)
            )
        self._pieces, self._links = [], {}

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
            while self._block.tag == "p" or self._block.tag in _ENDS_OPEN.get(tag, ()):
                self._close(self._block.tag)
        if tag in _VOID or (tag != "a" and _SELF_CLOSING.search(raw_attrs[-2:])):
            return
        element = _described(tag, raw_attrs)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCKS:
            element.parent, element.first, self._block.has_blocks = (
                self._block,
                len(self.lines),
                True,
            )
            self._block = element
            self.elements.append(element)
        elif tag == "a":
            self._link = element if element.name else None
        elif element.is_furniture and not (
            self._hiding or self._open_tags["pre"] or self._open_tags["code"]
        ):
            self._hiding = element

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An unmatched inline end tag never closes a block."""
        if tag in _BLOCKS:
            self._end_line()
        while self._open_tags[tag] and (
            tag in _BLOCKS or self._open[-1] is not self._block
        ):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.end, self._block = len(self.lines), element.parent or self._block
            self._link, self._hiding = (
                None if active is element else active
                for active in (self._link, self._hiding)
            )
            if element.tag == tag:
                break
