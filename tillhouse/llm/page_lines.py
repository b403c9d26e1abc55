"""Parse HTML into lines of text with per-line tag counts, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p blockquote pre td th figcaption".split())
ROOT_TAGS = frozenset({"html", "body"})
CONTAINER_TAGS = frozenset(
    "html body main article section div td center form header footer nav aside".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu
        ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title template noscript iframe svg canvas object audio video select textarea".split()
)

# Maps a start tag to the open elements it implicitly closes, unless a nested list or table is open inside them.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Boilerplate hints: tag names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button label".split()
)
_BOILERPLATE_ROLES = "navigation menu menubar banner contentinfo complementary search form dialog alert".split()
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer foot
    copyright sidebar aside widget related recommended share sharing social banner notice cookie cookies consent gdpr
    popup modal ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe signup
    login comment comments reply replies discussion""".split()
)
# Classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_IGNORED_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Hint for classes such as "post-header", which mark the article header rather than the site header.
ARTICLE_HEADER = "article header"
_ARTICLE_HEADER_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*header", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``cue`` is its boilerplate hint, if any. ``role`` is ``main`` or ``article`` if its tag or ARIA role says so.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    cue: str | None = None
    first: int = 0
    end: int = 0
    block: "Element | None" = None
    unseen: bool = False
    link: "Element | None" = None
    role: str | None = None


@dataclass
class Line:
    """The (text, element) fragments between two block boundaries, and the tag count since the previous line."""

    block: Element
    tags: int = 0
    pieces: list[tuple[str, Element]] = field(default_factory=list)


def parse_page(html: str) -> tuple[list[Element], list[Line]]:
    """Return the page's elements in document order, starting with the root, and its non-blank lines."""
    parser = _LineParser()
    # Truncate numeric character references, as the parser cannot convert one with thousands of digits.
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    return parser.elements, parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("html")
        root.block = root
        self.elements, self.lines = [root], []
        self._open = [root]
        self._open_tags = Counter()
        self._line = Line(root)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            if tag != "br":
                self._close("p")
            while self._open[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block.tag)
        elif tag == "a":
            self._close("a")
        self._line.tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._line.tags += 1
        # A misnested inline end tag must not close the current block element.
        if (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[-1].block is not self._open[-1]
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._line.block = element.block
            self._line.pieces.append((data, element))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises an error for most such sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard an incomplete tag or comment at the end of a truncated page so that it is not emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            attributes.get("class", ""),
            _find_boilerplate_keyword(tag, attributes),
            len(self.lines),
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.unseen = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        element.link = element if tag == "a" and "href" in attributes else parent.link
        element.role = next(
            (
                role
                for role in (tag, attributes.get("role"))
                if role in ("main", "article")
            ),
            None,
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self._end_line()
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if any(not text.isspace() for text, _ in self._line.pieces):
            self.lines.append(self._line)
            self._line = Line(self._line.block)
        else:
            self._line.pieces.clear()


def _find_boilerplate_keyword(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return tag
    if not attributes or tag in ("html", "body", "main"):
        return None
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return attributes["role"]
    if attributes.get("aria-hidden") == "true":
        return "aria-hidden"
    if _ARTICLE_HEADER_PATTERN.search(attributes.get("class", "")):
        return None if tag in HEADING_TAGS else ARTICLE_HEADER
    # Avoid false positives: heading ids are generated from their text, and syntax highlighters emit "comment" spans.
    names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}".split()
    relevant_names = (
        name for name in names if not name.startswith(_IGNORED_CLASS_PREFIXES)
    )
    words = (
        word.lower()
        for name in relevant_names
        for word in _NAME_WORD_PATTERN.findall(name)
    )
    return next(
        (
            word
            for word in words
            if word in _BOILERPLATE_KEYWORDS and (tag, word) != ("span", "comment")
        ),
        None,
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
