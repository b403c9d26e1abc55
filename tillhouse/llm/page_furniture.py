"""Detect HTML boilerplate from markup hints, captions and the structure of user comments."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from tillhouse.llm.page_lines import (
    ARTICLE_HEADER,
    CONTAINER_TAGS,
    HEADING_TAGS,
    ROOT_TAGS,
    PROSE_TAGS,
    Element,
    Line,
)

_MAX_CAPTION_LENGTH = 80

# Common captions for comment threads, adverts and related links, in English, German, Spanish and French.
_COMMENTS_CAPTION_PATTERN = re.compile(
    r"""(\d+\ |no\ |readers?'?\ |user\ )?(comments|(leser)?kommentare|comentarios|commentaires)(\ \(\d+\))?:?
    |\d+\ (comment|responses?|replies)|leave\ a\ (comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"""(advertisement|sponsored(\ content|\ links)?|anzeige|werbung|publicidad|publicité
    |related(\ articles|\ posts|\ stories|\ links)?|read\ (more|next)|most\ read|share\ this(\ \w+)?):?""",
    re.IGNORECASE | re.VERBOSE,
)
_BYLINE_PATTERN = re.compile(r"\b(ago|wrote|says|said|\d{1,4}[-./]\d\d?[-./]\d{1,4})\b")
_LINK_SEPARATOR_PATTERN = re.compile(r"(\s*\w[\w ]{0,20}:)?\W*")


class ElementContext(NamedTuple):
    """An element's text container (``box``) and its enclosing article, ``main`` and boilerplate (``furniture``)."""

    box: Element
    article: Element | None = None
    main: Element | None = None
    furniture: Element | None = None


class _SubtreeIndex:
    """Prefix sums over the page's lines, for constant-time queries on an element's subtree."""

    def __init__(self, lines: list[Line]):
        self._characters = [
            0,
            *accumulate(sum(len(text) for text, _ in line.pieces) for line in lines),
        ]
        self._titles = [0, *accumulate(line.block.tag == "h1" for line in lines)]
        self._headings = [
            0,
            *accumulate(line.block.tag in HEADING_TAGS for line in lines),
        ]

    def has_title(self, element: Element) -> bool:
        return self._titles[element.end] > self._titles[element.first]

    def has_most_text(self, element: Element) -> bool:
        return (
            2 * (self._characters[element.end] - self._characters[element.first])
            > self._characters[-1]
        )

    def is_whole_headed_page(self, element: Element) -> bool:
        return (
            element.end - element.first == len(self._headings) - 1
            and self._headings[-1] > 0
        )

    def follows_a_heading(self, element: Element) -> bool:
        return self._headings[element.first] > 0


def resolve_element_contexts(
    elements: list[Element], lines: list[Line]
) -> dict[Element, ElementContext]:
    """Map every element of a parsed page to its ``ElementContext``."""
    subtree_index = _SubtreeIndex(lines)
    boilerplate_elements = {
        *_find_hinted_boilerplate(elements, subtree_index),
        *_find_captioned_boilerplate(elements, lines, subtree_index),
        *_find_user_comments(elements, lines, subtree_index),
    }
    root, *descendants = elements
    contexts = {root: ElementContext(root)}
    for element in descendants:
        container, article, main, boilerplate = contexts[element.parent]
        is_paragraph = (
            element.end - element.first == 1 and lines[element.first].block is element
        )
        if element.tag in CONTAINER_TAGS and not is_paragraph:
            container = element
        if element in boilerplate_elements:
            boilerplate = element
        elif (
            element.tag in HEADING_TAGS
            and boilerplate
            and _is_article_header(boilerplate, contexts[boilerplate])
        ):
            boilerplate = contexts[boilerplate.parent].furniture
        article = element if element.role == "article" else article
        main = element if element.role == "main" else main
        contexts[element] = ElementContext(container, article, main, boilerplate)
    return contexts


def is_row_of_links(line: Line) -> bool:
    """Check whether a line is just two or more links and separators, with an optional leading label like "Share:"."""
    if len(line.pieces) < 2 or line.block.tag in HEADING_TAGS:
        return False
    if len({element.link for _, element in line.pieces if element.link}) < 2:
        return False
    return bool(
        _LINK_SEPARATOR_PATTERN.fullmatch(
            "".join(text for text, element in line.pieces if not element.link)
        )
    )


def _is_article_header(element: Element, context: ElementContext) -> bool:
    """Check whether an element is an article header, whose headings count as content, unlike a site header's."""
    return (
        element.cue == ARTICLE_HEADER
        or element.cue == "header"
        and bool(context.article or context.main)
    )


def _find_hinted_boilerplate(
    elements: list[Element], subtree_index: _SubtreeIndex
) -> Iterator[Element]:
    """Yield elements with a boilerplate hint, unless they wrap ``main``, the whole page, or a title and its text."""
    main_ancestors = set()
    for element in reversed(elements):
        if element.role == "main" or element in main_ancestors:
            main_ancestors.add(element.parent)
        elif element.cue and not subtree_index.is_whole_headed_page(element):
            is_titled = subtree_index.has_title(element) and element.cue not in (
                "header",
                ARTICLE_HEADER,
            )
            if not (
                is_titled
                and (element.role == "article" or subtree_index.has_most_text(element))
            ):
                yield element


def _find_captioned_boilerplate(
    elements: list[Element], lines: list[Line], subtree_index: _SubtreeIndex
) -> Iterator[Element]:
    """Yield containers starting with a caption like "Advertisement", and sections under a heading like "Comments"."""
    thread_headings = {}
    for line_index, line in enumerate(lines):
        text = _short_text(line)
        is_thread = _COMMENTS_CAPTION_PATTERN.fullmatch(text)
        if not (is_thread or _BOILERPLATE_CAPTION_PATTERN.fullmatch(text)):
            continue
        container, ancestor = None, line.block
        while (
            ancestor.first == line_index
            and ancestor.tag not in ROOT_TAGS
            and not (ancestor.role or subtree_index.has_title(ancestor))
        ):
            if subtree_index.has_most_text(ancestor) and not (
                is_thread and subtree_index.follows_a_heading(ancestor)
            ):
                break
            container, ancestor = ancestor, ancestor.parent
        if container and (
            container.end - container.first > 1 or line.block.tag in HEADING_TAGS
        ):
            yield container
            if is_thread and container.end - container.first == 1:
                thread_headings[container] = line.block.tag

    open_threads = {}
    for element in elements if thread_headings else ():
        if element in thread_headings:
            open_threads[element.parent] = thread_headings[element]
        elif element.tag in HEADING_TAGS and element.tag <= open_threads.get(
            element.parent, ""
        ):
            del open_threads[element.parent]
        elif element.parent in open_threads:
            yield element


def _find_user_comments(
    elements: list[Element], lines: list[Line], subtree_index: _SubtreeIndex
) -> Iterator[Element]:
    """Yield repeated siblings with the same tag and classes that look like user comments.

    Each must come after a heading and start with a byline such as "kim, 2 days ago", followed by a paragraph.
    """
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.end - element.first > 1 and subtree_index.follows_a_heading(element):
            byline, next_line = lines[element.first : element.first + 2]
            if (
                byline.block.tag not in PROSE_TAGS
                and next_line.block.tag == "p"
                and _BYLINE_PATTERN.search(_short_text(byline))
            ):
                sibling_groups[element.parent, element.tag, element.classes].append(
                    element
                )
    return (
        post for posts in sibling_groups.values() if len(posts) > 1 for post in posts
    )


def _short_text(line: Line) -> str:
    """Return the line's text with whitespace collapsed, or an empty string if it is too long for a caption."""
    text = "".join(text for text, _ in line.pieces).strip()
    return " ".join(text.split()) if len(text) <= _MAX_CAPTION_LENGTH else ""
