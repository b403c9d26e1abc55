"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Each line is scored by its ratio of characters to tags. Links and elements that the page marks as boilerplate (menus,
adverts and so on) count as markup. The ratios are smoothed with a Gaussian kernel, so that a short line between long
ones also counts as dense, and then clustered into dense and sparse lines. The content region is the element containing
most of the dense text, plus any siblings that continue it. The whole region is extracted to preserve headings and short
lines.
"""

import math
from collections import Counter
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.page_furniture import (
    ElementContext,
    is_row_of_links,
    resolve_element_contexts,
)
from tillhouse.llm.page_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    ROOT_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_page,
)
from tillhouse.llm.texts import scan_texts

# Score multiplier, applied once per content signal: being inside ``main``, being an article, and containing a title.
_MARKED_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, *, smoothing: float = 1.0, html_column: str = "html"
) -> DataFrame:
    """Add each page's main content as ``text`` and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines. ``smoothing`` is the standard deviation of the Gaussian kernel, in lines.

    Pages are parsed in full, even if long, deeply nested or malformed. A null page, or one without main content, yields
    an empty string. Rows are processed independently. Existing ``text`` and ``n_chars`` columns are overwritten, all
    other columns are preserved, and empty input produces empty output.
    """
    text = scan_texts(
        html_column, lambda: partial(main_text, smoothing=smoothing), pa.string()
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str, smoothing: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    elements, lines = parse_page(html)
    contexts = resolve_element_contexts(elements, lines)
    line_texts = [
        "" if is_row_of_links(line) else _shown(line, contexts) for line in lines
    ]
    char_counts = [
        _plain_characters(line, contexts) if text else 0
        for line, text in zip(lines, line_texts)
    ]
    if not any(char_counts):
        return ""
    ratios = np.array(char_counts) / [max(line.tags, 1) for line in lines]
    dense_indices = [i for i in _dense_lines(ratios, smoothing) if char_counts[i]] or [
        int(ratios.argmax())
    ]
    title_indices = [
        i for i, line in enumerate(lines) if line.block.tag == "h1" and char_counts[i]
    ]
    container = _best_container(
        lines, contexts, {i: char_counts[i] for i in dense_indices + title_indices}
    )
    if container.tag in ROOT_TAGS:
        prose_indices = [
            i
            for i, line in enumerate(lines)
            if line.block.parent is container and line.block.tag in PROSE_TAGS
        ]
        region = range(
            min(dense_indices + title_indices + prose_indices),
            max(dense_indices + title_indices + prose_indices) + 1,
        )
    else:
        region = _with_continuations(
            container, elements, lines, line_texts, char_counts
        )
    region = _with_title(region, lines, line_texts)
    return "\n".join(
        line_texts[i]
        for i in region
        if line_texts[i] and (char_counts[i] or lines[i].block.tag in PROSE_TAGS)
    )


def _dense_lines(ratios: np.ndarray, smoothing: float) -> list[int]:
    """Return the indices of dense lines, found by k-means clustering (k=2) of the smoothed ratios.

    The sparse centroid is fixed at 0 so that a page can consist entirely of content. Ratios are log-transformed first
    to stop a single very long paragraph from forming its own cluster.
    """
    radius = math.ceil(3 * smoothing)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(smoothing, 1e-9)) ** 2)
    smoothed = np.convolve(np.log1p(ratios), kernel / kernel.sum())[
        radius : radius + len(ratios)
    ]
    threshold = smoothed.max() / 2
    while (centroid_midpoint := smoothed[smoothed >= threshold].mean() / 2) < threshold:
        threshold = centroid_midpoint
    return np.flatnonzero(smoothed >= threshold).tolist()


def _best_container(
    lines: list[Line],
    contexts: dict[Element, ElementContext],
    dense_char_counts: dict[int, int],
) -> Element:
    """Return the article (or else innermost container) with the highest weighted character count in dense lines."""
    containers = [
        contexts[line.block].article or contexts[line.block].box for line in lines
    ]
    titled_containers = {
        container
        for container, line in zip(containers, lines)
        if line.block.tag == "h1"
    }
    scores = Counter()
    for i, char_count in dense_char_counts.items():
        container = containers[i]
        signal_count = (
            (container.role == "article")
            + (container in titled_containers)
            + bool(contexts[container].main)
        )
        scores[container] += char_count * _MARKED_WEIGHT**signal_count
    return max(scores, key=scores.get)


def _with_continuations(
    container: Element,
    elements: list[Element],
    lines: list[Line],
    line_texts: list[str],
    char_counts: list[int],
) -> range:
    """Return the container's line range, extended to adjacent siblings that continue its text.

    Siblings that contain a menu are never included. Those with the same tag and classes are. Any others are included
    only if they look like prose and their parent contains nothing else from its opening heading onward.
    """
    has_title = any(
        line.block.tag == "h1" for line in lines[container.first : container.end]
    )
    if container.role == "article" and has_title:
        return range(container.first, container.end)
    if container.tag == "section" and container.parent.tag not in ROOT_TAGS:
        return range(container.parent.first, container.parent.end)
    while (
        container.parent.tag not in ROOT_TAGS
        and container.parent.end - container.parent.first
        == container.end - container.first
    ):
        container = container.parent

    def get_visible_indices(element: Element) -> list[int]:
        return [i for i in range(element.first, element.end) if line_texts[i]]

    def has_no_menu(element: Element) -> bool:
        return all(
            char_counts[i] or lines[i].block.tag in PROSE_TAGS
            for i in get_visible_indices(element)
        )

    def is_continuation(element: Element) -> bool:
        if not has_no_menu(element):
            return False
        has_same_markup = (element.tag, element.classes) == (
            container.tag,
            container.classes,
        )
        if has_same_markup and (
            container.classes or container.tag in ("article", "section")
        ):
            return True
        tags = [lines[i].block.tag for i in get_visible_indices(element)]
        is_single_line_match = (
            has_same_markup and len(tags) == 1 == container.end - container.first
        )
        is_prose = (
            element.tag not in CONTAINER_TAGS
            or is_single_line_match
            or tags[:2] in (["h1", "p"], ["p", "p"])
        )
        return in_content_wrapper and is_prose

    siblings = [
        element
        for element in elements
        if element.parent is container.parent and get_visible_indices(element)
    ]
    preceding = [
        element for element in reversed(siblings) if element.end <= container.first
    ]
    following = [element for element in siblings if element.first >= container.end]
    parent_start = container.parent.first
    starts_with_heading = (
        container.parent.tag not in ROOT_TAGS
        and char_counts[parent_start]
        and lines[parent_start].block.tag in HEADING_TAGS
    )
    in_content_wrapper = bool(starts_with_heading) and all(map(has_no_menu, preceding))
    parts = [
        container,
        *takewhile(is_continuation, [] if has_title else preceding),
        *takewhile(is_continuation, following),
    ]
    return range(min(part.first for part in parts), max(part.end for part in parts))


def _with_title(region: range, lines: list[Line], line_texts: list[str]) -> range:
    """Extend an untitled region to include the preceding visible line if that line is an ``h1``.

    A title in a separate container is skipped if the region starts with its own heading or is not adjacent to that
    container.
    """
    prev_index = next((i for i in reversed(range(region.start)) if line_texts[i]), None)
    if (
        prev_index is None
        or lines[prev_index].block.tag != "h1"
        or any(lines[i].block.tag == "h1" for i in region)
    ):
        return region
    in_separate_container = lines[prev_index].block.parent.end < region.stop
    if in_separate_container and (
        lines[region.start].block.tag in HEADING_TAGS
        or lines[prev_index].block.parent.end < region.start
    ):
        return region
    return range(prev_index, region.stop)


def _plain_characters(line: Line, contexts: dict[Element, ElementContext]) -> int:
    return sum(
        len(text.strip())
        for text, element in line.pieces
        if not (element.link or contexts[element].furniture)
    )


def _shown(line: Line, contexts: dict[Element, ElementContext]) -> str:
    return " ".join(
        "".join(
            text for text, element in line.pieces if not contexts[element].furniture
        ).split()
    )
