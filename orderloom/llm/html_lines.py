"""Convert events from the standard library's HTML parser into lines of text with tag counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their effect on the text: no end tag, never rendered as text, or starting a new line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li "
    "ol p pre summary table tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a block's class, id or role, that mark it as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sidebar signup social "
    "sponsor sponsored subscribe widget".split()
)
# Name prefixes that describe an element's contents or topic rather than its purpose, as in `has-sidebar`.
_MODIFIER_WORDS = frozenset("category has no tag topic with without".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A block element. Elements are indexed in document order, so a `parent` has a lower index than its children.

    `kind` is the element's ARIA role if that is `article` or `main`, and its tag otherwise.
    """

    tag: str
    kind: str
    parent: int
    container: int
    in_article: bool = False
    is_furniture: bool = False


class Line(NamedTuple):
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: int


class _InlineScope:
    """Tracks an inline element and is truthy while it is open. An unclosed element ends with its enclosing block."""

    def __init__(self):
        self._tag, self._open = None, {}

    def __bool__(self) -> bool:
        return self._tag is not None

    def start(self, tag: str) -> None:
        if self._tag is None:
            self._tag, self._open = tag, {}
        self._open[tag] = self._open.get(tag, 0) + 1

    def end(self, tag: str, ends_block: bool) -> bool:
        """Process an end tag and return whether it falls within this scope."""
        if self._open.get(tag):
            self._open[tag] -= 1
            self._tag = self._tag if self._open[self._tag] else None
            return True
        self._tag = None if ends_block else self._tag
        return not ends_block


class LineReader(HTMLParser):
    """Collects `lines` and `elements` without building a DOM tree. Tolerates malformed nesting."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("page", "page", 0, 0)]
        self._current, self._open = 0, Counter()
        self._unseen = _InlineScope()
        self._inline_furniture = _InlineScope()
        self._in_link = False
        self._parts = []
        self._own_parts = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            self._unseen.start(tag)
        elif _is_block(tag):
            self._end_line()
            if tag not in _VOID_TAGS:
                self._open_block(tag, dict(attrs))
        elif tag not in _VOID_TAGS:
            self._open_inline(tag, dict(attrs))
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._unseen.end(tag, ends_block=self._open[tag] > 0):
            return
        if self._inline_furniture:
            self._inline_furniture.end(tag, ends_block=self._open[tag] > 0)
        if _is_block(tag):
            self._end_line()
            self._in_link = False
            while self._open[tag] and self._close_block() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        self._parts.append(data)
        if self._inline_furniture:
            return
        if self._in_link:
            self._link_chars += len(data.strip())
        else:
            self._own_parts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. Some Python versions raise on unknown section names."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        """Flush the buffered line, dropping it if it contains only inline boilerplate.

        A line containing only links and separators counts entirely as link text.
        """
        if not self._parts:
            return
        plain_text = "".join(self._own_parts).strip()
        if plain_text or self._link_chars:
            text = " ".join("".join(self._parts).split())
            only_links = self._link_chars and not any(map(str.isalnum, plain_text))
            link_chars = len(text) if only_links else min(self._link_chars, len(text))
            self.lines.append(Line(text, link_chars, max(self._tags, 1), self._current))
            self._tags = 0
        self._parts, self._own_parts, self._link_chars = [], [], 0

    def _open_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag in _NON_CONTENT_TAGS or _is_hidden(attributes):
            self._unseen.start(tag)
        elif (
            self._inline_furniture
            or _extract_name_words(tag, attributes) & _BOILERPLATE_WORDS
            and not self._open["pre"]
        ):
            self._inline_furniture.start(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        while (
            current := self.elements[self._current]
        ).tag == "p" or current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_block()
        index = len(self.elements)
        words = _extract_name_words(tag, attributes)
        kind = role if (role := attributes.get("role")) in ("article", "main") else tag
        is_page_header = (
            tag == "header" or "header" in words
        ) and not current.in_article
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not words.isdisjoint(_BOILERPLATE_WORDS)
            or _is_hidden(attributes)
        )
        self.elements.append(
            Element(
                tag,
                kind,
                parent=self._current,
                container=index if tag in _CONTAINER_TAGS else current.container,
                in_article=current.in_article or kind in ("article", "main"),
                is_furniture=(is_boilerplate or is_page_header)
                and kind not in ("html", "body", "main"),
            )
        )
        self._current, self._inline_furniture = index, _InlineScope()
        self._open[tag] += 1

    def _close_block(self) -> str:
        closed = self.elements[self._current]
        self._current = closed.parent
        self._open[closed.tag] -= 1
        return closed.tag


def _is_block(tag: str) -> bool:
    """Whether a tag starts a new line. A custom element does if it is named as furniture, like `cookie-banner`."""
    return (
        tag in _BLOCK_TAGS
        or "-" in tag
        and not _BOILERPLATE_WORDS.isdisjoint(_extract_name_words(tag, {}))
    )


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Tokenize an element's class, id, role and custom tag name. Skip heading ids, which only repeat the heading."""
    name_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = [
        name
        for key, value in attributes.items()
        if value and key in name_attrs
        for name in value.split()
    ]
    name_words = set()
    for name in [tag, *names] if "-" in tag else names:
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words[:1]):
            name_words.update(words)
    return name_words


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        attributes.get("style") and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
