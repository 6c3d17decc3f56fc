"""Parse HTML into blocks of visible text, annotated with their page zone and link density."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they affect text extraction. Any element not listed as inline starts a new block.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "script small span strike strong style sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# Tags and class/id/role keywords that mark the page frame (headers, navigation, ads). A frame may contain an article.
_FRAME_TAGS = set("form header menu nav".split())
_FRAME_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Tags and keywords that mark secondary content. Articles nested inside these are not the page's main content.
_ASIDE_TAGS = set("aside dialog footer".split())
_ASIDE_WORDS = set(
    "comment comments complementary contentinfo footer recommended related replies reply".split()
)

# Class names such as "has-sidebar" or "tag-menu" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(IntEnum):
    """Page regions, ordered from least to most likely to contain the main content."""

    HIDDEN = 0
    ASIDE = 1
    FRAME = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """Whitespace-normalized text with its zone and link density (the fraction of characters inside links)."""

    text: str
    zone: int
    linked: float


class _Element(NamedTuple):
    tag: str
    zone: Zone


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.stack = [_Element("", Zone.UNMARKED)]
        self.depths = Counter()
        self.parts: list[str] = []
        self.zone, self.linked = Zone.UNMARKED, 0

    def _zone_of(self, tag: str, attributes: dict[str, str | None]) -> Zone:
        parent_zone, keywords = self.stack[-1].zone, set()
        if parent_zone == Zone.HIDDEN or tag in _INVISIBLE_TAGS:
            return Zone.HIDDEN
        if attributes and tag not in ("html", "body"):
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            ):
                return Zone.HIDDEN
            if attribute_text := " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            ):
                keywords = {
                    word.lower()
                    for word in _NAME_WORD_PATTERN.findall(
                        _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
                    )
                }
        if tag == "main" or attributes.get("role") == "main":
            return max(parent_zone, Zone.MAIN)
        if parent_zone == Zone.ASIDE or tag in _ASIDE_TAGS or keywords & _ASIDE_WORDS:
            return Zone.ASIDE
        if tag in _FRAME_TAGS or keywords & _FRAME_WORDS:
            return Zone.FRAME
        is_headline = (
            tag == "h1"
            and parent_zone == Zone.FRAME
            and self.stack[-2].zone == Zone.ARTICLE
        )
        if (
            tag == "article"
            or is_headline
            or attributes.get("itemprop") == "articleBody"
        ):
            return Zone.ARTICLE
        return parent_zone

    def end_block(self) -> None:
        if self.parts:
            raw_text = "".join(self.parts)
            if text := " ".join(raw_text.split()):
                self.blocks.append(
                    Block(text, int(self.zone), min(1.0, self.linked / len(text)))
                )
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self.stack[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if (
                self.depths["p"]
                and tag not in _INVISIBLE_TAGS
                and self.stack[-1].zone != Zone.HIDDEN
            ):
                self.handle_endtag("p")
        if tag not in _VOID_TAGS:
            self.stack.append(_Element(tag, self._zone_of(tag, dict(attrs))))
            self.depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag != "br":
            self.end_block()
        depth = self.depths[tag]
        # An inline end tag must not close block elements that are still open inside it.
        while (
            depth
            and self.depths[tag] == depth
            and (tag not in _INLINE_TAGS or self.stack[-1].tag in _INLINE_TAGS)
        ):
            self.depths[self.stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        zone = self.stack[-1].zone
        if zone != Zone.HIDDEN:
            if zone != self.zone:
                self.end_block()
                self.zone = zone
            self.parts.append(data)
            self.linked += len(data.strip()) if self.depths["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class rejects unknown section types."""
        return self.parse_bogus_comment(i, report)


def parse_text_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with character references decoded. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
