"""Parse the visible text of an HTML page into one line per block, classified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Line(NamedTuple):
    text: str
    tag: str
    zone: Zone


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by their layout, nesting and closing rules.
_BLOCK_TAGS = _name_set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_SIBLING_CLOSED_TAGS = _name_set("dd dt li td th tr")

# Elements, ARIA roles and class/id keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer form menu nav object select svg template video"
)
_BOILERPLATE_KEYWORDS = _name_set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sidebar signup social sponsor sponsored subscribe toolbar widget"""
)
_MAIN_CONTENT_KEYWORDS = _name_set("article articlebody content entry main post story")
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_TAG = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#\d{64,};?")


@lru_cache(maxsize=4096)
def _classify_zone(tag: str, raw_attrs: str, parent_zone: Zone) -> Zone:
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if tag in ("html", "body") or parent_zone == Zone.FURNITURE:
        return parent_zone
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    non_modifiers = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    words = set(re.findall("[a-z]+", non_modifiers))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = (
        tag == "header" or "header" in words
    ) and parent_zone == Zone.UNMARKED
    if (
        is_hidden
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
    ):
        return Zone.FURNITURE
    if tag == "article":
        return Zone.ARTICLE
    return (
        max(parent_zone, Zone.MAIN)
        if tag in _BLOCK_TAGS and words & _MAIN_CONTENT_KEYWORDS
        else parent_zone
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("&#0;", text)) if "&" in text else text


class _Element(NamedTuple):
    tag: str
    block: str
    zone: Zone


class _PageParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self._open = [_Element("", "", Zone.UNMARKED)]
        self._depth = Counter()
        self._parts: list[str] = []
        self._block = ""
        self._zone = Zone.UNMARKED
        self._linked = 0

    def text(self, raw_text: str) -> None:
        # Skip inline boilerplate, such as a button in the middle of a line.
        if self._open[-1].zone == self._zone:
            self._parts.append(_decode_entities(raw_text))
            self._linked += len(raw_text.strip()) if self._depth["a"] else 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag not in _VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            block = self._open[-1].block
            if tag in _BLOCK_TAGS and (
                block == "p" or block == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self.end(block)
            _, block, parent_zone = self._open[-1]
            zone = _classify_zone(tag, raw_attrs, parent_zone)
            self._open.append(_Element(tag, tag if tag in _BLOCK_TAGS else block, zone))
            self._depth[tag] += 1
        if tag in _BLOCK_TAGS or self._open[-1].zone > self._zone:
            self.end_line()

    def end(self, tag: str) -> None:
        ends_line = tag in _BLOCK_TAGS
        while self._depth[tag]:
            closed = self._open.pop()
            self._depth[closed.tag] -= 1
            ends_line |= closed.tag in _BLOCK_TAGS or closed.zone > self._open[-1].zone
            if closed.tag == tag:
                break
        if ends_line or self._open[-1].zone > self._zone:
            self.end_line()

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            is_link = self._linked > 0.8 * len(text) and self._block != "h1"
            zone = (
                Zone.FURNITURE if is_link and self._zone != Zone.ARTICLE else self._zone
            )
            self.lines.append(Line(text, self._block, zone))
        self._parts, self._linked = [], 0
        _, self._block, self._zone = self._open[-1]


def _narrow_to_main_content(lines: list[Line]) -> list[Line]:
    """If a content zone has the headline or most of the text, mark other lines as boilerplate."""
    total_chars = sum(len(line.text) for line in lines if line.zone != Zone.FURNITURE)
    for zone in (Zone.ARTICLE, Zone.MAIN):
        zone_lines = [line for line in lines if line.zone >= zone]
        has_headline = len(zone_lines) > 1 and any(
            line.tag == "h1" for line in zone_lines
        )
        if has_headline or 2 * sum(len(line.text) for line in zone_lines) > total_chars:
            # The headline may be just outside the content zone that it belongs to.
            return [
                (
                    line
                    if line.zone >= zone or line.tag == "h1" and not has_headline
                    else line._replace(zone=Zone.FURNITURE)
                )
                for line in lines
            ]
    return [line._replace(zone=min(line.zone, Zone.UNMARKED)) for line in lines]


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Return a page's title and lines. Lines have entities decoded and whitespace collapsed."""
    parser, title, pos = _PageParser(), "", 0
    while match := _TAG.search(html, pos):
        if match.start() > pos:
            parser.text(html[pos : match.start()])
        pos = match.end()
        closing_slash, name, raw_attrs = match.groups()
        if not name:
            continue
        tag = name.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END[tag].search(html, pos)
            if tag == "title" and not title:
                title = html[pos : end_match.start()]
            pos = end_match.end()
        else:
            parser.start(tag, raw_attrs)
    parser.text(html[pos:])
    parser.end_line()
    return title, _narrow_to_main_content(parser.lines)
