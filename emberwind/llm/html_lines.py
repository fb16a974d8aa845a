"""Parse HTML into lines of text with markup metadata, using the standard library's parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# Tag names grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote".split())
CONTAINER_TAGS = frozenset("html body main article section div td form center".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside br caption dd details dialog dl dt fieldset figcaption figure footer header "
        "hgroup hr legend li menu nav ol summary table tbody tfoot th thead tr ul".split()
    )
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies disqus footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Generic layout words that are ignored when classifying a name: an `ad-slot` is still an ad.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content item items left links list "
    "posts right section signup slot stories text thread top unit widget wrap wrapper".split()
)
# The open elements that each start tag implicitly closes, in addition to paragraphs.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
_FEED_CHARS = 1 << 20


class BoilerplateHint(IntEnum):
    """How strongly the markup indicates that an element is boilerplate.

    A name such as `related-work` only contains a boilerplate keyword (`MENTIONED`), while
    `reader-comments` ends in one (`NAMED`).
    """

    NONE = 0
    MENTIONED = 1
    NAMED = 2
    TAGGED = 3


@dataclass
class Element:
    """An HTML element with the index of its parent. Element 0 is the document root.

    `holder` is the innermost enclosing element within `block` that has a boilerplate hint, or the
    block itself if there is none.
    """

    tag: str
    parent: int
    block: int
    holder: int
    unread: bool = False
    mark: BoilerplateHint = BoilerplateHint.NONE


@dataclass(frozen=True)
class Line:
    """The text between two block boundaries, with its block, common `holder` and markup counts."""

    text: str
    block: int
    holder: int
    n_tags: int
    link_chars: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's non-empty lines and its elements in document order. Accepts any string."""
    # Truncate extremely long numeric character references, which break the parser's int conversion.
    html = _LONG_CHAR_REFERENCE.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", parent=0, block=0, holder=0)]
        self._open, self._open_tags = [0], Counter()
        self._parts: list[str] = []
        self._holders: set[int] = set()
        self._n_tags = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self._current.unread:
            self._end_line()
        if tag in BLOCK_TAGS and not (self._current.unread and self._is_shut_off(tag)):
            while (block := self.elements[self._current.block].tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._leave(block)
        self._n_tags += 1
        if tag in VOID:
            return
        attributes = {name: value or "" for name, value in attrs}
        index = len(self.elements)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_skipped = self._current.unread or tag in SKIPPED_TAGS or bool(is_hidden)
        block = index if tag in BLOCK_TAGS else self._current.block
        hint = self._mark(tag, attributes)
        holder = index if hint or tag in BLOCK_TAGS else self._current.holder
        self.elements.append(
            Element(tag, self._open[-1], block, holder, is_skipped, hint)
        )
        self._open.append(index)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._n_tags += 1
        if tag in BLOCK_TAGS and not self._current.unread:
            self._end_line()
        if self._open_tags[tag]:
            self._leave(tag)

    def handle_data(self, data):
        if not self._current.unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
            if not data.isspace():
                self._holders.add(self._current.holder)

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self):
        super().close()
        self._end_line()

    @property
    def _current(self) -> Element:
        return self.elements[self._open[-1]]

    def _is_shut_off(self, tag: str) -> bool:
        """Return whether a tag inside skipped content leaves the enclosing paragraph open."""
        return tag == "br" or any(self._open_tags[name] for name in SKIPPED_TAGS)

    def _mark(self, tag: str, attributes: dict[str, str]) -> BoilerplateHint:
        # A header inside an article contains the headline, so it is not boilerplate.
        exempt_name = "header" if self._open_tags["article"] else None
        if tag in BOILERPLATE_TAGS and tag != exempt_name:
            return BoilerplateHint.TAGGED
        hint = BoilerplateHint.NAMED if tag == "form" else BoilerplateHint.NONE
        if (
            attributes
            and tag not in ("html", "body", "main")
            and not self._open_tags["pre"]
        ):
            # A heading's id usually repeats its text and says nothing about its role.
            keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
            for name in _MODIFIER_CLASS.sub(
                "", " ".join(attributes.get(key, "") for key in keys)
            ).split():
                words = [
                    word
                    for word in map(str.lower, _WORD.findall(name))
                    if word != exempt_name
                ]
                is_keyword = [
                    word in FURNITURE_WORDS
                    for word in words
                    if word not in LAYOUT_WORDS
                ]
                if any(is_keyword):
                    hint = max(
                        hint,
                        (
                            BoilerplateHint.NAMED
                            if is_keyword[-1]
                            else BoilerplateHint.MENTIONED
                        ),
                    )
        return hint

    def _leave(self, tag: str) -> None:
        while True:
            element = self._current
            if element.tag in BLOCK_TAGS and not element.unread:
                self._end_line()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            block = self._current.block
            holder = self._holders.pop() if len(self._holders) == 1 else block
            self.lines.append(Line(text, block, holder, self._n_tags, link_chars))
            self._n_tags = 0
            self._holders.clear()
        self._parts, self._link_chars = [], 0
