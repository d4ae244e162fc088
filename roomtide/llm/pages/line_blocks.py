"""Main text extraction from web pages using the line-block distribution function (Chen 2010).

A page is stripped of markup and split into lines, with blank lines inserted between containers. Text lengths
are summed over a sliding window of lines. A content region starts where that sum rises sharply and ends where
it drops to zero. The article is the region with the most text, plus the regions that continue it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.common.frames import map_rows
from roomtide.llm.pages.markup import HEADINGS, PARAGRAPHS, Element, Line, Page

WINDOW_LINES = 3
SURGE_CHARS = 80
# Non-paragraph lines below this ratio of unlinked text are navigation, unless their parent list meets the ratio.
_MIN_UNLINKED = 0.4
_ITEMS = {"dd", "dt", "li"}
# Comment section headings in English, French, German and Spanish.
_COMMENTS = re.compile(
    r"(?:\d+ |reader |user )?(?:comments|commentaires|kommentare|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ (?:comment|commentaire|kommentar|comentario|repl(?:y|ies)|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Advert labels in the same languages, and the prefix of a copyright notice.
_ADVERT_LABELS = {
    "advertisement",
    "sponsored content",
    "publicité",
    "anzeige",
    "werbung",
    "publicidad",
}
_COPYRIGHT = re.compile(r"(?:(?:©|\(c\)|copyright) ?){1,2}(?:19|20)\d\d", re.IGNORECASE)
# Weight multiplier, applied once for text in an article element and once for text in the headline's container.
_EMPHASIS = 4


class _Row(NamedTuple):
    """A candidate content line, with its line number and its container element (``box``)."""

    number: int
    line: Line
    box: Element


def surges_and_dives(
    lengths: Sequence[int], window: int, threshold: int
) -> list[range]:
    """Return the line ranges where the sliding-window sum reaches ``threshold``, or its peak if that is lower.

    A range runs from its first non-empty line until the sum drops to zero, so it includes short lines at either end.
    """
    prefix_sums = list(accumulate([0, *lengths, *[0] * window]))
    window_sums = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]
    cutoff = min(threshold, max(window_sums))
    regions = []
    start = None
    reached_cutoff = False
    for index, total in enumerate(window_sums):
        if not total:
            if reached_cutoff:
                regions.append(range(start, index))
            start, reached_cutoff = None, False
        elif start is not None or lengths[index]:
            start = index if start is None else start
            reached_cutoff = reached_cutoff or total >= cutoff
    return regions


def _headline(page: Page) -> int:
    """Return the headline's line number, or -1. Prefer the longest heading found in the title, then an ``h1``."""
    ranks = (
        (
            len(line.text) * (line.text[:200] in page.title[:1000]),
            line.element.tag == "h1",
            len(line.text),
            -index,
        )
        for index, line in enumerate(page.lines)
        if line.element.tag in HEADINGS
    )
    return -max((rank for rank in ranks if any(rank[:2])), default=(1,))[-1]


def _story(page: Page, headline: int) -> Element | None:
    """Return the article element containing the headline, if the headline is an ``h1`` or a prefix of the title."""
    if headline < 0:
        return None
    line = page.lines[headline]
    if line.element.tag != "h1" and not page.title.startswith(line.text):
        return None
    return next(
        (element for element in line.element.outward() if element.tag == "article"),
        None,
    )


def _content_rows(page: Page, headline: int) -> list[_Row]:
    """Return the non-boilerplate lines with their containers: the nearest article, else the nearest layout element.

    An element containing the headline and either its article or most of the text is a wrapper, even if marked as
    boilerplate. Nested articles are treated as reader comments. The headline may be in the article's own header.
    A copyright notice is treated as a footer only if it is the page's last line and outside every container.
    """
    unlinked_sums = [0, *accumulate(line.length for line in page.lines)]
    text_sums = [0, *accumulate(len(line.text) for line in page.lines)]
    root, *elements = page.elements
    containers = {root: root}
    dropped = set()
    main_article = _story(page, headline)
    wrappers = set(main_article.outward()) if main_article else set()
    for element in elements:
        parent_container = containers[element.parent]
        num_chars = unlinked_sums[element.end] - unlinked_sums[element.first]
        is_wrapper = (
            element.first <= headline < element.end
            and 2 * (num_chars - page.lines[headline].length) > unlinked_sums[-1]
        )
        is_boilerplate = (
            element.is_furniture or element.tag == parent_container.tag == "article"
        )
        if element.parent in dropped or (
            is_boilerplate and not is_wrapper and element not in wrappers
        ):
            dropped.add(element)
        is_container = element.tag == "article" or (
            element.is_frame and parent_container.tag != "article"
        )
        containers[element] = (
            element if is_container and element not in dropped else parent_container
        )

    def has_low_link_density(start: int, end: int) -> bool:
        return unlinked_sums[end] - unlinked_sums[start] >= _MIN_UNLINKED * (
            text_sums[end] - text_sums[start]
        )

    def is_content(index: int, line: Line) -> bool:
        element = line.element
        container = containers[line.element]
        if element in dropped:
            return index == headline and (
                container.tag == "article"
                or (container is not root and _names(line.text, page.title))
            )
        if element.tag in ("p", "div") and (
            line.is_link_row or line.text[:20].lower() in _ADVERT_LABELS
        ):
            return False
        if (
            container is root
            and 0 < index == len(page.lines) - 1
            and _COPYRIGHT.match(line.text)
        ):
            return False
        in_text_list = element.tag in _ITEMS and has_low_link_density(
            element.parent.first, element.parent.end
        )
        return (
            element.tag in PARAGRAPHS
            or in_text_list
            or has_low_link_density(index, index + 1)
        )

    return [
        _Row(*item, containers[item[1].element])
        for item in enumerate(page.lines)
        if is_content(*item)
    ]


def _names(heading: str, title: str) -> bool:
    """Return whether the heading makes up most of the title, which rules out matching only the site name."""
    return 2 * len(heading) > len(title) and heading in title


def _without_comments(rows: list[_Row], headline: int) -> Iterator[_Row]:
    """Drop the rows from a comment section heading to the end of its container.

    If a heading of the same or a higher level follows in that container, the section is kept as article content.
    """
    last_heading = {
        (row.box, row.line.element.tag): row.number
        for row in rows
        if row.line.element.tag in HEADINGS
    }
    skip_until = 0
    for row in rows:
        tag = row.line.element.tag
        if (
            tag in HEADINGS
            and row.number > headline
            and _COMMENTS.fullmatch(row.line.text)
        ):
            if all(
                last_heading.get((row.box, other), 0) <= row.number
                for other in HEADINGS
                if other <= tag
            ):
                skip_until = max(skip_until, row.box.end)
        if row.number >= skip_until:
            yield row


def _without_bare_headings(rows: list[_Row], headline: int) -> list[_Row]:
    """Drop subheadings whose entire section, such as a list of links, was filtered out."""
    retained = []
    for row in reversed(rows):
        tag = row.line.element.tag
        end = min(retained[-1].number, row.box.end) if retained else row.box.end
        if tag in HEADINGS and max(headline + 1, row.box.first) < row.number < end - 1:
            next_tag = retained[-1].line.element.tag if end < row.box.end else tag
            if next_tag in HEADINGS and next_tag <= tag:
                continue
        retained.append(row)
    return retained[::-1]


def _are_alike(left: Element, right: Element) -> bool:
    """Return whether two containers are the same element or matching siblings, such as an article's sections."""
    is_section = left.tag == "section" or (left.tag == "div" and bool(left.name))
    return left is right or (
        is_section
        and (left.tag, left.name, left.parent) == (right.tag, right.name, right.parent)
    )


def _spaced(rows: list[_Row], window: int) -> Iterator[_Row | None]:
    """Insert ``window`` blank lines (``None``) between containers, except between matching single-line siblings."""
    for prev, row in zip([rows[0], *rows], rows):
        containers = prev.box, row.box
        if prev.box is not row.box and not (
            _are_alike(*containers) and all(c.end - c.first == 1 for c in containers)
        ):
            yield from [None] * window
        yield row


def main_text(source: str, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """Return the text blocks of a page's article in document order, separated by blank lines."""
    page = Page(source)
    headline = _headline(page)
    rows = _without_bare_headings(
        list(_without_comments(_content_rows(page, headline), headline)), headline
    )
    if not rows:
        return ""
    title_container = next((row.box for row in rows if row.number == headline), None)
    padded_rows = list(_spaced(rows, window))
    weighted_lengths = [
        (
            max(row.line.length, 1)
            * _EMPHASIS ** ((row.box.tag == "article") + (row.box is title_container))
            if row
            else 0
        )
        for row in padded_rows
    ]
    regions = surges_and_dives(weighted_lengths, window, surge)
    # Regions in the article whose headline matches the page title take priority over longer regions elsewhere.
    matches_title = (
        title_container is not None
        and title_container.tag == "article"
        and _names(page.lines[headline].text, page.title)
    )
    title_regions = [
        r
        for r in regions
        if matches_title and len(r) > 1 and padded_rows[r[0]].box is title_container
    ]
    best_region = max(
        title_regions or regions,
        key=lambda region: sum(weighted_lengths[i] for i in region),
    )
    main_container = padded_rows[best_region[0]].box

    # Nested containers and section boundaries split an article into several regions, so extend it to its last
    # region and include the short lines in between.
    def is_continuation(container: Element) -> bool:
        is_child = (
            main_container.parent is not None
            and container.parent is main_container
            and container.has_blocks
        )
        is_matching_sibling = (container.tag, container.name, container.parent) == (
            main_container.tag,
            main_container.name,
            main_container.parent,
        )
        return (
            _are_alike(container, main_container)
            or is_child
            or (
                main_container.parent is title_container
                and (container is title_container or is_matching_sibling)
            )
        )

    article_rows = [
        padded_rows[i]
        for region in regions
        if is_continuation(padded_rows[region[0]].box)
        for i in region
    ]
    first_line = article_rows[0].number
    last_line = article_rows[-1].number
    article_root = (
        main_container
        if all(row.box is main_container for row in article_rows)
        else main_container.parent or main_container
    )

    def should_include(row: _Row) -> bool:
        if row.number == headline:
            return (article_root.parent or article_root).first <= headline <= last_line
        in_article = first_line <= row.number <= last_line and (
            row.box.has_blocks or not row.box.name
        )
        return in_article or _are_alike(row.box, main_container)

    return "\n\n".join(row.line.text for row in rows if should_include(row))


def extract_main_text(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    window: int = WINDOW_LINES,
    surge: int = SURGE_CHARS,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article's ``text`` and its ``n_chars`` in code points, for every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. A single ``<br>`` counts as whitespace, and two end a block. No shuffle is required.

    Null, empty and boilerplate-only pages produce an empty string. Pages of any length are parsed in full, in
    linear time; unclosed and unmatched tags are tolerated, and invalid UTF-8 is replaced with U+FFFD. Ties
    between regions go to the earliest. Null and duplicate ids and URLs pass through, an empty input returns
    no rows, and only the id, URL and HTML columns are read.
    """
    if window < 1 or surge < 1:
        raise ValueError("window and surge must be at least 1.")

    def extract_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            source = (row.pop("html") or b"").decode("utf-8-sig", "replace")
            yield row | {"text": main_text(source, window, surge)}

    input_df = pages_df.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("binary").alias("url"),
        F.col(html_column).cast("binary").alias("html"),
    )
    return map_rows(
        input_df, extract_rows, "page_id long, url binary, text string"
    ).selectExpr(
        "page_id", "string(url) AS url", "text", "bigint(length(text)) AS n_chars"
    )
