"""Main-text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

An event-based parser splits a page into lines, one per text block. A line's ratio is its character
count divided by its tag count. Link text counts as markup, as does text that the page marks as
boilerplate (menus, adverts and so on). The ratios are smoothed with a Gaussian kernel and split
into two clusters. The dense cluster determines which container holds the article. Selecting a
container rather than individual lines preserves the article's headings and short paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMOOTHING_LINES = 1.0

# Score multiplier for a container that holds the page title.
_TITLE_WEIGHT = 4

# HTML tags grouped by how the extractor treats them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad adbox ads adsbygoogle adslot adv advert advertisement advertising adverts alert banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog disclaimer disqus footer header masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply responses "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that describe the page layout or article topic rather than the element itself.
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?:(?:has|no|with|without|category|tag)[-_]|content-sidebar|comments-(?:open|closed))\S*"
)
_ARTICLE_HEADER_PATTERN = re.compile(
    r"\b(?:article|entry|post|story)[-_]*header", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+|one|no) (?:comments?|responses?|repl(?:y|ies))|(?:readers?'? |user )?comments"
    r"|leave a (?:comment|reply))[\s\d():]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Add a ``text`` column containing the article in ``html``, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Malformed markup is parsed on a best-effort basis. A null page, or
    one without an article, yields an empty string. No rows are dropped or shuffled. An existing
    ``text`` column is replaced.

    Args:
        pages: DataFrame with an ``html`` column.
        smoothing: The standard deviation of the Gaussian kernel, in lines.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        encoded = (html.as_py() or b"" for html in html_batch.cast(pa.large_binary()))
        texts = [
            extract_article_text(html.decode(errors="replace"), smoothing)
            for html in encoded
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_text_udf("html"))


def extract_article_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the article text from a single HTML page."""
    lines = _LineParser().lines_of(html)
    _unmark_wrappers(lines)
    candidates = _select_marked_content(list(_iter_content_lines(lines)))
    if not candidates:
        return ""
    ratios = np.zeros(len(lines))
    for line in candidates:
        ratios[line.number] = line.plain_chars / max(line.tags, 1)
    smoothed = _gaussian_smooth(np.log1p(ratios), smoothing)
    threshold = min(
        _find_density_threshold(smoothed),
        max(smoothed[line.number] for line in candidates),
    )
    dense_lines = [line for line in candidates if smoothed[line.number] >= threshold]
    return "\n".join(line.text for line in _select_main_region(candidates, dense_lines))


def _unmark_wrappers(lines: list[_Line]) -> None:
    """Reclassify boilerplate elements that actually wrap the main content.

    A form or an element with a boilerplate name is a wrapper if it contains the title and most of
    the text, or if it encloses a titled article and the page has no title outside boilerplate.
    """
    char_offsets = [0, *accumulate(line.plain_chars for line in lines)]
    titles = [line for line in lines if line.block.tag == "h1"]
    lacks_title = all(title.is_furniture() for title in titles)
    for title in titles:
        element = title.block.furniture
        if element and (element.tag == "form" or element.tag not in _BOILERPLATE_TAGS):
            n_chars = (
                char_offsets[min(element.end_line, len(lines))]
                - char_offsets[element.first_line]
            )
            element.wraps_content |= (
                2 * (n_chars - title.plain_chars) > char_offsets[-1]
            )
            wraps_article = title.block.in_article and not element.in_article
            element.wraps_content |= lacks_title and wraps_article and title.is_prose()


def _iter_content_lines(lines: list[_Line]) -> Iterator[_Line]:
    """Yield non-boilerplate lines, skipping from a "Comments" heading to the end of its parent."""
    skip_until = 0
    for line in lines:
        if line.block.tag in _HEADING_TAGS - {
            "h1"
        } and _COMMENTS_HEADING_PATTERN.fullmatch(line.text):
            skip_until = max(skip_until, line.block.parent.end_line)
        if line.number >= skip_until and not line.is_furniture():
            yield line


def _select_marked_content(lines: list[_Line]) -> list[_Line]:
    """Return the lines that the page marks as content.

    Falls back to all lines if none are marked, or if they are teasers next to a longer article.
    """
    marked_lines = [line for line in lines if line.block.in_content]
    title_containers = {
        line.block.container for line in lines if line.block.tag == "h1"
    }
    article_chars = sum(
        line.plain_chars for line in lines if line.block.container in title_containers
    )
    are_teasers = article_chars > sum(line.plain_chars for line in marked_lines)
    if not marked_lines or (
        are_teasers and not any(element.in_content for element in title_containers)
    ):
        return lines
    return marked_lines


def _gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _find_density_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the sparse centroid fixed at zero."""
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _select_main_region(
    candidates: list[_Line], dense_lines: list[_Line]
) -> list[_Line]:
    """Return the title and the lines of the container with most dense text and similar siblings."""
    container_by_line = _assign_containers(candidates, dense_lines)
    scores = Counter()
    for line in dense_lines:
        scores[container_by_line[line.number]] += line.plain_chars
    titles = [line for line in candidates if line.block.tag == "h1"]
    prose_containers = {
        container_by_line[line.number]
        for line in dense_lines
        if line.block.tag not in _HEADING_TAGS
    }
    for title_container in prose_containers.intersection(
        container_by_line[title.number] for title in titles
    ):
        scores[title_container] *= _TITLE_WEIGHT
    best = max(scores, key=scores.get)
    if not scores[best] and not best.in_content:
        return []

    parts = {
        best,
        *(
            part
            for part in set(container_by_line.values())
            if part.continues(best, scores[part] > 0)
        ),
    }
    # A title that is a sibling of the container indicates an article spanning several containers.
    headline = next(
        (title for title in titles if title.block.parent is best.parent), None
    )
    if headline:
        parts.update(_find_article_containers(candidates, headline))
    start = min(part.first_line for part in parts)
    end = max(part.end_line for part in parts)
    # Trim low-density nested elements at either end of the container; they are not article text.
    anchors = [
        number for number, container in container_by_line.items() if container in parts
    ]
    paragraphs = (line.number for line in dense_lines if line.block.tag == "p")
    anchors += [number for number in paragraphs if start <= number < end]
    cells = (line for line in candidates if line.block.tag == "td")
    anchors += [cell.number for cell in cells if cell.block.parent.container in parts]
    first, last = min(anchors), max(anchors)
    region_lines = [
        line
        for line in candidates
        if first <= line.number <= last
        and (line.is_prose() or line.block.tag in _HEADING_TAGS)
    ]
    if any(first <= title.number <= last for title in titles):
        return region_lines
    preceding_titles = [
        title for title in titles if 0 < first - title.number <= 3 and title.is_prose()
    ]
    return preceding_titles[-1:] + region_lines


def _find_article_containers(candidates: list[_Line], headline: _Line) -> set[_Element]:
    """Find paragraph containers among the headline's parent and its children.

    The search starts at the headline and stops at the first list of links.
    """
    article_root = headline.block.parent
    containers = set()
    if article_root.tag not in _CONTAINER_TAGS - {"body"}:
        return containers
    for line in candidates:
        if headline.number <= line.number < article_root.end_line:
            container = line.block.container
            if not line.is_prose():
                return containers - {container}
            if line.block.tag == "p" and article_root in (container, container.parent):
                containers.add(container)
    return containers


def _assign_containers(
    candidates: list[_Line], dense_lines: list[_Line]
) -> dict[int, _Element]:
    """Map line numbers to containers, treating repeated dense single-line divs as paragraphs."""

    def get_sibling_key(element: _Element) -> tuple | None:
        is_single_line = (
            element.container is element and element.end_line - element.first_line == 1
        )
        return (
            (element.parent, element.classes)
            if is_single_line and element.tag == "div"
            else None
        )

    dense_div_counts = Counter(
        filter(None, (get_sibling_key(line.block) for line in dense_lines))
    )
    blocks = {line.number: line.block for line in candidates}
    return {
        number: (
            block.parent if dense_div_counts[get_sibling_key(block)] > 1 else block
        ).container
        for number, block in blocks.items()
    }


class _Element:
    """An HTML element and the state it inherits from its ancestors."""

    def __init__(
        self, tag: str, attributes: dict, parent: _Element | None, first_line: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.classes = attributes.get("class")
        self.first_line = first_line
        self.end_line = float("inf")
        self.block = self.container = self
        self.furniture: _Element | None = None
        self.wraps_content = self.in_content = self.in_article = self.in_link = (
            self.unread
        ) = False
        if parent is None:
            return
        self.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.unread = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        self.in_article = parent.in_article or tag == "article"
        self.in_content = (
            parent.in_content
            or self.in_article
            or "main" in (tag, attributes.get("role"))
        )
        if tag in _INLINE_TAGS:
            self.block = parent.block
        is_boilerplate = _is_boilerplate(
            tag, attributes, self.block.tag in _HEADING_TAGS
        )
        self.furniture = self if is_boilerplate else parent.furniture
        if tag not in _CONTAINER_TAGS or parent.in_article:
            self.container = parent.container

    def continues(self, other: _Element, is_dense: bool) -> bool:
        """Return whether this is a similar sibling that continues the article in ``other``."""
        is_similar = (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )
        return is_similar and (
            self.tag == "section" or (is_dense and bool(self.classes))
        )


def _is_hidden(attributes: dict) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _is_boilerplate(tag: str, attributes: dict, in_heading: bool) -> bool:
    if (
        tag in _BOILERPLATE_TAGS
        or not attributes
        or tag in ("html", "body", "main", "h1")
    ):
        return tag in _BOILERPLATE_TAGS
    # Avoid false positives in headings: the id repeats the text and the class may contain "header".
    attribute_names = ("class", "role") if in_heading else ("class", "id", "role")
    values = _IGNORED_NAME_PATTERN.sub(
        "", " ".join(attributes.get(name) or "" for name in attribute_names)
    )
    tokens = set(
        map(
            str.lower,
            [*_NAME_TOKEN_PATTERN.findall(values), attributes.get("aria-label") or ""],
        )
    )
    return not _BOILERPLATE_NAMES.isdisjoint(
        tokens - {"header"} if in_heading else tokens
    )


@dataclass(frozen=True)
class _Line:
    """A text block with its non-link character count and the tag count since the previous line."""

    number: int
    text: str
    plain_chars: int
    tags: int
    block: _Element

    def is_furniture(self) -> bool:
        boilerplate = self.block.furniture
        if boilerplate and boilerplate.in_article:
            # The title in an article's own header is content, not boilerplate.
            if self.block.tag in (
                _HEADING_TAGS if boilerplate.tag == "header" else ("h1",)
            ):
                boilerplate = boilerplate.parent.furniture
        elif boilerplate and self.block.tag == "h1":
            is_main_header = boilerplate.tag == "header" and boilerplate.in_content
            if is_main_header or _ARTICLE_HEADER_PATTERN.search(
                boilerplate.classes or ""
            ):
                boilerplate = boilerplate.parent.furniture
        return boilerplate is not None and not boilerplate.wraps_content

    def is_prose(self) -> bool:
        """Return whether the line is over 25% non-link text or a paragraph in an ``<article>``."""
        is_paragraph = self.block.tag == "p" and self.block.in_article
        return is_paragraph or 4 * self.plain_chars > len(self.text)


class _LineParser(HTMLParser):
    """Converts parser events into lines, tracking only the stack of open elements."""

    def __init__(self) -> None:
        super().__init__()
        self._lines: list[_Line] = []
        self._open = _Element("", {}, None, 0)
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def lines_of(self, html: str) -> list[_Line]:
        # HTMLParser rejects unknown marked sections, whereas browsers skip them as comments.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_line()
        return self._lines

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _SKIPPED_TAGS
            and not self._open.unread
        ):
            self._end_line()
            if self._open.block.tag == "p" and tag not in _VOID_TAGS:
                self._close("p")
            while self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open.block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        self._open = _Element(tag, dict(attributes), self._open, len(self._lines))
        self._open_tags[tag] += 1
        boilerplate = self._open.furniture
        if boilerplate and (
            tag == "main" or (tag, boilerplate.tag) == ("article", "form")
        ):
            boilerplate.wraps_content = True

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._open is not self._open.block
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open.unread and self._open.furniture is self._open.block.furniture:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open.in_link

    def _close(self, tag: str) -> None:
        """Close elements up to the nearest open ``tag``. An inline tag never closes a block."""
        while tag not in _INLINE_TAGS or self._open is not self._open.block:
            element = self._open
            if element.block is element and not element.unread:
                self._end_line()
            element.end_line = len(self._lines)
            self._open_tags[element.tag] -= 1
            self._open = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", "".join(self._pieces)).strip()
        if text:
            plain_chars = max(len(text) - self._link_chars, 0)
            self._lines.append(
                _Line(len(self._lines), text, plain_chars, self._tags, self._open.block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0
