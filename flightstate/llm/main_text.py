"""Main text extraction from web pages using the line-block distribution algorithm.

Each page is reduced to lines of text, and line lengths are summed over a sliding window. The sums rise sharply where
the article begins and drop to zero where it ends. Link-heavy lines and the markup between layout containers count
as blank lines, so the result does not depend on line breaks in the HTML source.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightstate.llm.frames import apply_text_udf
from flightstate.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    extract_lines,
)

# Cap on the peak window sum, so that one very long paragraph does not raise the threshold above the other content.
FULL_WINDOW_CHARS = 1000


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, surge_share: float = 0.4
) -> DataFrame:
    """Extract the article from each full `html` page into `text`, dropping menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A window counts as content (a surge) if its text length reaches `surge_share` of the page's peak window sum or of
    `FULL_WINDOW_CHARS`, whichever is smaller, so both short and long articles are detected. Explicitly marked main
    content and sibling sections are kept together regardless of their relative lengths.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis
    and never raises. Tied regions are all kept. Rows are processed independently, so duplicates and nulls in any
    column are allowed.
    """
    if window_lines < 1 or not 0 < surge_share <= 1:
        raise ValueError(
            "window_lines must be at least 1, and surge_share above 0 and at most 1"
        )

    def extract_batch(html_batch: list[str]) -> list[str]:
        return [
            extract_page_text(html, window_lines, surge_share) for html in html_batch
        ]

    return pages.withColumn(
        "text", apply_text_udf(pages, "html", extract_batch, "string")
    )


def extract_page_text(
    html: str, window_lines: int = 3, surge_share: float = 0.4
) -> str:
    """Extract one page's text, from the first dense window to the first empty window after the last dense one."""
    lines = _pad_with_blanks(
        _filter_to_marked_content(extract_lines(html)), window_lines
    )
    lengths = [_content_length(line) if line else 0 for line in lines]
    # window_sums[i] covers the window ending at line i.
    window_sums = [
        sum(lengths[max(stop - window_lines, 0) : stop])
        for stop in range(1, len(lines) + 1)
    ]
    if not (peak := max(window_sums)):
        return ""
    dense_windows = [
        i
        for i, chars in enumerate(window_sums)
        if chars >= surge_share * min(peak, FULL_WINDOW_CHARS)
    ]
    start = next(i for i in range(dense_windows[0], 0, -1) if not window_sums[i - 1])
    end = window_sums.index(0, dense_windows[-1])
    content_lines = [
        lines[i]
        for i in range(start, end)
        if lines[i] and all(window_sums[i : i + window_lines])
    ]
    prev_line = next(
        (line for line in reversed(lines[:start]) if line and _content_length(line)),
        None,
    )
    if (
        prev_line
        and prev_line.block.tag in HEADING_TAGS
        and content_lines[0].block.tag not in HEADING_TAGS
    ):
        content_lines.insert(0, prev_line)
    return "\n".join(line.text for line in content_lines)


def _content_length(line: Line) -> int:
    """Return a line's non-link length, or 0 if it is mostly links. `h1` and article paragraphs count in full."""
    if line.block.tag == "h1" or (line.block.tag == "p" and line.block.article):
        return len(line.text)
    return line.plain_chars if 2 * line.plain_chars >= len(line.text) else 0


def _filter_to_marked_content(lines: list[Line]) -> list[Line]:
    """Restrict lines to main and article elements if those contain the headline or over a quarter of the text."""
    for is_marked in (lambda block: block.is_main, lambda block: block.article):
        marked_lines = [line for line in lines if is_marked(line.block)]
        has_headline = len(marked_lines) > 1 and any(
            line.block.tag == "h1" for line in marked_lines
        )
        if has_headline or 4 * sum(map(_content_length, marked_lines)) > sum(
            map(_content_length, lines)
        ):
            lines = [
                line
                for line in lines
                if is_marked(line.block)
                or (line.block.tag == "h1" and not has_headline)
            ]
    return lines


def _pad_with_blanks(lines: list[Line], window_lines: int) -> list[Line | None]:
    """Insert a window of blank lines at both ends and between containers, except within the largest container."""
    cache: dict[Element, Element] = {}
    containers = _merge_sections(
        lines,
        [
            line.block.article
            or _find_closest_ancestor(line.block, _is_text_container, cache)
            for line in lines
        ],
    )
    largest_indices = _largest_container_indices(lines, containers)
    blanks = [None] * window_lines
    padded = list(blanks)
    for i, line in enumerate(lines):
        if (
            i
            and containers[i] is not containers[i - 1]
            and not largest_indices[0] < i <= largest_indices[-1]
        ):
            padded += blanks
        padded.append(line)
    return padded + blanks


def _largest_container_indices(
    lines: list[Line], containers: list[Element]
) -> list[int]:
    """Return the indices of the lines in the container with the most text."""
    char_counts = Counter()
    for line, container in zip(lines, containers):
        char_counts[container] += _content_length(line)
    largest = max(char_counts, key=char_counts.get, default=None)
    return [i for i, container in enumerate(containers) if container is largest]


def _merge_sections(lines: list[Line], containers: list[Element]) -> list[Element]:
    """Assign one container to sibling sections, their subsections, and the headline and introduction just before them.

    A section is either explicitly marked up or a `div` that starts with a heading and contains body text. Sections
    that end before the headline are excluded.
    """
    if not (
        content_indices := [i for i, line in enumerate(lines) if _content_length(line)]
    ):
        return containers
    end = _largest_container_indices(lines, containers)[-1]
    headline_index = max(
        (i for i in content_indices if i <= end and lines[i].block.tag == "h1"),
        default=0,
    )
    first_tags = {containers[i]: lines[i].block.tag for i in reversed(content_indices)}
    heading_divs = {
        container
        for container, tag in first_tags.items()
        if container.tag == "div" and tag in HEADING_TAGS
    }

    def is_section_part(element: Element) -> bool:
        if (parent := element.parent) is None or element.article:
            return False
        wraps_body = parent in heading_divs and parent.lines == element.lines + 1
        return (
            "section" in (element.tag, parent.tag)
            or element in heading_divs
            or wraps_body
        )

    cache: dict[Element, Element] = {}
    section_roots = {
        container: _find_closest_ancestor(
            container, lambda element: not is_section_part(element), cache
        )
        for container in first_tags
        if is_section_part(container)
    }
    body_containers = {
        containers[i]
        for i in content_indices
        if i >= headline_index and lines[i].block.tag not in HEADING_TAGS
    }
    sections = body_containers & section_roots.keys()
    sections |= {container.parent for container in sections} & section_roots.keys()
    first_by_root: dict[Element, Element] = {}
    merged = [
        (
            first_by_root.setdefault(section_roots[container], container)
            if container in sections
            else container
        )
        for container in containers
    ]
    start = _largest_container_indices(lines, merged)[0]
    intro_containers = {
        merged[i] for i in content_indices if headline_index <= i < start
    }
    if (
        merged[start] in sections
        and lines[headline_index].block.tag == "h1"
        and len(intro_containers) == 1
    ):
        merged[headline_index] = merged[start]
    return merged


def _is_text_container(element: Element) -> bool:
    """Return whether an element is a multi-line container. The main element counts as a single container."""
    return (
        element.tag in CONTAINER_TAGS
        and element.lines > 1
        and not element.parent.is_main
    )


def _find_closest_ancestor(
    element: Element,
    predicate: Callable[[Element], bool],
    cache: dict[Element, Element],
) -> Element:
    """Return the closest ancestor matching `predicate`, including the element itself, or the root if none matches."""
    visited = []
    while element not in cache and element.parent and not predicate(element):
        visited.append(element)
        element = element.parent
    ancestor = cache.get(element, element)
    cache.update(dict.fromkeys(visited, ancestor))
    return ancestor
