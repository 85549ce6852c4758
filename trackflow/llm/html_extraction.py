"""Main text extraction from web pages using text-to-tag ratios.

A streaming parser splits a page into lines, one per text block, regardless of line breaks in the source. The lines'
text-to-tag ratios are smoothed with a Gaussian kernel and clustered into content and non-content. All content lines
are kept, and their enclosing elements only expand the selection, which preserves headings and short paragraphs.
Boilerplate such as menus and user comments is filtered out first.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from trackflow.llm.corpus import text_or_empty

SMOOTHING_SIGMA = 1.0
# The innermost container with at least this share of the content text is kept whole, along with any other content.
REGION_SHARE = 0.75

# HTML tags grouped by layout role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address summary".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div center table thead tbody tfoot tr td th details fieldset hgroup".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"hr"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
# Tags that can contain a user comment, and the allowed tags and maximum length of its byline.
_COMMENT_TAGS = frozenset("article div li".split())
_BYLINE_TAGS = _COMMENT_TAGS | {"header", "footer", "address"}
_MAX_BYLINE_LENGTH = 60

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the line range ``[first, stop)``."""

    tag: str
    first: int
    stop: int = 0
    furniture: bool = False
    unseen: bool = False

    def holds(self, line_index: int) -> bool:
        return self.first <= line_index < self.stop


@dataclass(slots=True)
class _Line:
    """A text block with its non-link character count, tag count and enclosing block tag."""

    text: str
    characters: int
    tags: int
    block: str


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    words = (
        word
        for name in names
        if not name.startswith(_STATE_PREFIXES)
        for word in _NAME_WORD_PATTERN.findall(name)
    )
    return any(word.lower() in _BOILERPLATE_KEYWORDS for word in words)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _LayoutParser(HTMLParser):
    """Parses HTML into text lines and collects block elements in closing order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.elements: list[_Element] = []
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._blocks = ["html"]
        self._pieces: list[str] = []
        self._tags = self._linked = self._unseen = 0
        self.feed(html)
        self.close()
        self._end_line()
        while self._open:
            self._pop()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser would fail on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_line()
            while self._blocks[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._blocks[-1])
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {} if tag in ("html", "body", "main") else dict(attrs)
        has_boilerplate_name = bool(attributes) and _has_boilerplate_name(attributes)
        # An inline element counts as boilerplate only when standalone, not in the middle of a sentence.
        is_standalone = not is_block and self._blocks[-1] not in _PROSE_TAGS
        is_ignored = (
            tag in _IGNORED_TAGS
            or (has_boilerplate_name and is_standalone)
            or (bool(attributes) and _is_hidden(attributes))
        )
        is_article_header = tag == "header" and self._open_tags["article"] > 0
        self._open.append(
            _Element(
                tag,
                len(self.lines),
                0,
                has_boilerplate_name
                or (tag in _BOILERPLATE_TAGS and not is_article_header),
                is_ignored,
            )
        )
        self._open_tags[tag] += 1
        self._unseen += is_ignored
        if is_block:
            self._blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._linked += len(data.strip())

    def _close(self, tag: str) -> None:
        while self._pop().tag != tag:
            pass

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._unseen -= element.unseen
        if element.tag in _BLOCK_TAGS:
            self._end_line()
            self._blocks.pop()
            element.stop = len(self.lines)
            self.elements.append(element)
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                _Line(
                    text,
                    max(len(text) - self._linked, 0),
                    max(self._tags, 1),
                    self._blocks[-1],
                )
            )
            self._tags = 0
        self._pieces, self._linked = [], 0


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def content_cluster_mask(ratios: np.ndarray) -> np.ndarray:
    """Split ratios into two clusters and return a mask of the upper cluster.

    The lower centroid is fixed at zero so that a page containing only content is not split in two.
    """
    mask = ratios > 0
    while mask.any():
        next_mask = mask & (ratios >= ratios[mask].mean() / 2)
        if next_mask.sum() == mask.sum():
            break
        mask = next_mask
    return mask


def _non_boilerplate_mask(page: _LayoutParser) -> np.ndarray:
    """Return a mask of lines outside boilerplate (menus, footers, forms, etc.). Whole-article wrappers are exempt."""
    cumulative_chars = np.cumsum([0, *(line.characters for line in page.lines)])
    cumulative_headlines = np.cumsum([0, *(line.block == "h1" for line in page.lines)])
    depth_deltas = np.zeros(len(page.lines) + 1, int)
    for element in page.elements:
        if element.furniture:
            has_headline = (
                cumulative_headlines[element.stop] > cumulative_headlines[element.first]
            )
            has_most_text = (
                cumulative_chars[element.stop] - cumulative_chars[element.first]
                > cumulative_chars[-1] / 2
            )
            if not (has_headline and has_most_text and element.tag != "header"):
                depth_deltas[element.first] += 1
                depth_deltas[element.stop] -= 1
    return np.cumsum(depth_deltas[:-1]) == 0


def _has_byline(page: _LayoutParser, element: _Element) -> bool:
    """Check whether a multi-line element starts with a short line that is neither a heading nor a sentence."""
    if element.stop - element.first < 2:
        return False
    line = page.lines[element.first]
    return (
        line.block in _BYLINE_TAGS
        and line.text[-1] not in ".?!。？！"
        and len(line.text) <= _MAX_BYLINE_LENGTH
    )


def _comment_structure_mask(
    page: _LayoutParser, has_text: np.ndarray, headline: int
) -> np.ndarray:
    """Return a mask of lines after the headline that are structured like user comments.

    Matches adjacent elements with bylines, and ``<article>`` elements that follow the main article and have either a
    byline or a single text block.
    """
    candidates = [
        (element, _has_byline(page, element))
        for element in page.elements
        if element.tag in _COMMENT_TAGS
    ]
    starts = {
        (el.tag, el.first)
        for el, has_byline in candidates
        if has_byline and el.first > headline
    }
    stops = {
        (el.tag, el.stop)
        for el, has_byline in candidates
        if has_byline and el.first > headline
    }
    main_article = next(
        (el for el, _ in candidates if el.tag == "article" and el.holds(headline)), None
    )
    cumulative_blocks = np.cumsum([0, *has_text])
    mask = np.zeros(len(page.lines), bool)
    for el, has_byline in candidates:
        in_thread = has_byline and (
            (el.tag, el.stop) in starts or (el.tag, el.first) in stops
        )
        follows_article = (
            main_article is not None
            and el.tag == "article"
            and el.first >= main_article.stop
        )
        is_comment = follows_article and (
            has_byline or cumulative_blocks[el.stop] - cumulative_blocks[el.first] == 1
        )
        if el.first > headline and (in_thread or is_comment):
            mask[el.first : el.stop] = True
    return mask


def _unlabelled_comment_mask(
    page: _LayoutParser, ratios: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of user comment lines that are not identified by a class, id or role.

    These lines are structured like comments and follow a complete article (a headline and at least two paragraphs).
    Lines that share a container with the article text, or are followed by more of it, count as part of the article.
    """
    empty_mask = np.zeros(len(page.lines), bool)
    headline = next(
        (i for i in np.flatnonzero(eligible) if page.lines[i].block == "h1"), None
    )
    if (
        headline is None
        or not (
            comment_mask := _comment_structure_mask(page, ratios > 0, headline)
        ).any()
    ):
        return empty_mask
    non_comment_ratios = ratios * ~comment_mask
    paragraphs = [
        i
        for i in np.flatnonzero(non_comment_ratios)
        if i > headline and page.lines[i].block == "p"
    ]
    if len(paragraphs) < 2:
        return empty_mask
    article_end = max(
        paragraphs[1], np.flatnonzero(content_cluster_mask(non_comment_ratios))[-1]
    )
    for first, last in ((headline, paragraphs[0]), (article_end, article_end)):
        ancestors = [
            el
            for el in page.elements
            if el.tag not in _PROSE_TAGS and el.holds(first) and el.holds(last)
        ]
        stops = (
            el.stop for el in ancestors if el is ancestors[0] or el.tag == "article"
        )
        comment_mask[: max(stops, default=len(comment_mask))] = False
    return comment_mask


def _find_article_start(
    page: _LayoutParser, first: int, stop: int, eligible: np.ndarray
) -> int:
    """Return the article's first line index, extending the range back to its lead's headline or its own headings."""
    headline = next(
        (
            i
            for i in reversed(range(stop))
            if eligible[i] and page.lines[i].block == "h1"
        ),
        None,
    )
    ancestors = (
        []
        if headline is None
        else [element for element in page.elements if element.holds(headline)]
    )
    if ancestors and headline < first:
        lead_stop = max(
            (element.stop for element in ancestors if element.stop <= first),
            default=first,
        )
        if all(
            page.lines[i].block in _PROSE_TAGS
            for i in range(lead_stop, first)
            if eligible[i]
        ):
            first = headline
    lower_bound = next(
        (element.first for element in ancestors if element.tag == "article"), 0
    )
    while first > lower_bound and (
        not eligible[first - 1] or page.lines[first - 1].block in _HEADING_TAGS
    ):
        first -= 1
    return first


def _find_article_region(
    page: _LayoutParser, weights: np.ndarray, eligible: np.ndarray
) -> range:
    """Return the article's line range, which covers every line with a nonzero content weight."""
    content_lines = np.flatnonzero(weights)
    cumulative_share = np.cumsum([0, *weights]) / weights.sum()
    containers = [
        el
        for el in page.elements
        if el.tag not in _PROSE_TAGS and el.tag not in ("html", "body")
    ]
    shares = [
        (el, cumulative_share[el.stop] - cumulative_share[el.first])
        for el in containers
    ]
    is_headline, is_paragraph = (
        eligible & [line.block == tag for line in page.lines] for tag in ("h1", "p")
    )
    cumulative_counts = np.cumsum([(0, 0), *zip(is_headline, is_paragraph)], axis=0)
    titled = [
        (el, share)
        for el, share in shares
        if (cumulative_counts[el.stop] > cumulative_counts[el.first]).all()
    ]
    # Include the main article even if it is too short to be classified as content.
    main_article, _ = max(
        (pair for pair in titled if pair[0].tag == "article"),
        key=lambda pair: pair[1],
        default=(None, 0),
    )
    main_container = next((el for el, share in shares if share >= REGION_SHARE), None)
    first_container, last_container = (
        next((el for el in containers if el.holds(i)), None)
        for i in content_lines[[0, -1]]
    )
    selected = [
        el
        for el in (main_article, main_container, first_container, last_container)
        if el
    ]
    selected += [el for el, share in shares if share and el.tag == "article"]
    selected += [el for el, share in titled if 0 < share < REGION_SHARE]
    first = min([content_lines[0], *(el.first for el in selected)])
    stop = max([content_lines[-1] + 1, *(el.stop for el in selected)])
    # If the content has no container, extend the range over the adjacent prose.
    while (
        not (main_container and first_container)
        and first > 0
        and (not eligible[first - 1] or page.lines[first - 1].block in _PROSE_TAGS)
    ):
        first -= 1
    while (
        not (main_container and last_container)
        and stop < len(page.lines)
        and eligible[stop]
        and page.lines[stop].block in _PROSE_TAGS
    ):
        stop += 1
    return range(_find_article_start(page, first, stop, eligible), stop)


def extract_main_blocks(html: str, sigma: float = SMOOTHING_SIGMA) -> list[str]:
    """Return a page's main text blocks in document order."""
    page = _LayoutParser(html)
    is_text = [
        line.characters >= len(line.text) / 4 or line.block in _HEADING_TAGS
        for line in page.lines
    ]
    eligible = _non_boilerplate_mask(page) & np.array(is_text, bool)
    char_counts = np.array([line.characters for line in page.lines]) * eligible
    if not char_counts.any():
        return []
    ratios = char_counts / np.array([line.tags for line in page.lines])
    eligible &= ~_unlabelled_comment_mask(page, ratios, eligible)
    ratios *= eligible
    weights = char_counts * content_cluster_mask(smooth(ratios, sigma) * (ratios > 0))
    return [
        page.lines[i].text
        for i in _find_article_region(page, weights, eligible)
        if eligible[i]
    ]


def extract_main_text(
    pages: DataFrame, separator: str = "\n", sigma: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Return one row per page: ``page_id``, ``url``, the main ``text`` joined by ``separator``, and ``n_blocks``.

    Character references are decoded and whitespace within a block is collapsed to one space. Null, empty and
    boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis. Rows are
    processed independently without a shuffle; null ids and URLs are passed through.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [
                extract_main_blocks(html.as_py(), sigma) for html in batch["html"]
            ]
            yield batch.drop_columns("html").append_column(
                "blocks", pa.array(blocks, pa.list_(pa.string()))
            )

    projected = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return projected.mapInArrow(
        extract_partition, "page_id long, url string, blocks array<string>"
    ).select(
        "page_id",
        "url",
        array_join("blocks", separator).alias("text"),
        size("blocks").alias("n_blocks"),
    )
