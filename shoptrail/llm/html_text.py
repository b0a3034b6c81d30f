"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

A streaming parser splits each page into lines, one per text block. Each line's text-to-tag ratio is
smoothed, and 2-means clustering finds the threshold between dense and sparse lines. Containers of
dense lines are grouped by signature, and the group with the most text is selected as the article.
Short paragraphs in those containers are kept, while sparse, markup-heavy containers are dropped.
Both ratios and text lengths are weighted by hints from tags and class names.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.batches import sanitize_text, with_arrow_columns

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address br caption dd details dl dt fieldset figcaption figure hr html li ol summary table th "
    "tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing side sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Truncating to eight digits is safe, as
# the value is still outside the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_SIGMA_LINES = 1.0
_RADIUS_LINES = 3
# Cap on characters per tag. Lines above it are clearly prose and must not inflate the threshold.
_FULL_RATIO = 400
# Score multiplier for the candidate region that follows the title.
_TITLE_BONUS = 4
# Per-character weights for each part of a page.
_BOILERPLATE_WEIGHT = 0.002
_MAIN_WEIGHT = 8
_ARTICLE_WEIGHT = 2
_TITLED_ARTICLE_WEIGHT = 8


class _Scope(NamedTuple):
    """Parser context derived from the currently open elements. Element IDs start at 1.

    ``box`` is the innermost container. All containers within an article are scored as a single
    ``container``. ``furniture`` is the innermost boilerplate element, or 0 if there is none.
    """

    block: str = "body"
    box: int = 0
    container: int = 0
    article: int = 0
    furniture: int = 0
    in_main: bool = False
    in_link: bool = False
    is_unseen: bool = False


class _ContainerSignature(NamedTuple):
    """Grouping key for related sibling containers, such as the sections of one text."""

    parent: int
    tag: str
    classes: str | None


@dataclass(frozen=True, slots=True)
class _Line:
    text: str
    tags: int
    link_chars: int
    scope: _Scope


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    markers = _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _NAME_PART_PATTERN.findall(names))
    )
    markers |= _BOILERPLATE_TAGS & {tag}
    # A header inside an article holds its title, so it is not boilerplate.
    return bool(markers - {"header"} if in_article else markers) and tag not in (
        "html",
        "body",
    )


class _LineParser(HTMLParser):
    """Collect text lines from parser events without building a DOM. Tolerates unclosed tags."""

    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self.containers = {0: _ContainerSignature(-1, "", None)}
        self._scope = _Scope()
        self._open = []
        self._open_counts = Counter()
        self._parts, self._line_scope = [], self._scope
        self._elements = self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and not self._scope.is_unseen:
            self._end_line()
            if (
                self._scope.block == "p"
                and tag != "br"
                or self._scope.block == tag == "li"
            ):
                self._close(self._scope.block)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._scope))
            self._open_counts[tag] += 1
            self._scope = self._scope_in(tag, dict(attrs))

    def _scope_in(self, tag: str, attributes: dict[str, str | None]) -> _Scope:
        block, box, container, article, boilerplate, in_main, in_link, is_hidden = (
            self._scope
        )
        self._elements = element_id = self._elements + 1
        is_main = tag == "main" or attributes.get("role") == "main"
        if attributes or tag in _BOILERPLATE_TAGS:
            is_hidden = is_hidden or _is_hidden(attributes)
            if not is_main and _is_boilerplate(tag, attributes, bool(article)):
                boilerplate = element_id
        if tag in _BLOCK_TAGS:
            block = tag
        if tag in _CONTAINER_TAGS:
            box = element_id
        if tag == "article" or tag in _CONTAINER_TAGS and not article:
            self.containers[element_id] = _ContainerSignature(
                container, tag, attributes.get("class")
            )
            container = element_id
            article = element_id if tag == "article" else 0
        in_main = in_main or is_main
        in_link = in_link or tag == "a" and "href" in attributes
        is_hidden = is_hidden or tag in _IGNORED_TAGS
        return _Scope(
            block, box, container, article, boilerplate, in_main, in_link, is_hidden
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._scope.is_unseen:
            self._end_line()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, self._scope = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._scope.is_unseen or not self._parts and data.isspace():
            return
        if not self._parts or self._scope.furniture < self._line_scope.furniture:
            self._parts, self._link_chars, self._line_scope = [], 0, self._scope
        # Skip inline boilerplate, such as an ad or a button in the middle of a line.
        if self._scope.furniture == self._line_scope.furniture:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._scope.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of failing on unknown types."""
        return self.parse_bogus_comment(i, report)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                _Line(text, max(self._tags, 1), link_chars, self._line_scope)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def close(self) -> None:
        super().close()
        self._end_line()


def _find_boilerplate(lines: list[_Line]) -> np.ndarray:
    """Return the ID of each line's enclosing boilerplate element, or 0 if there is none.

    An element that is named like boilerplate but contains the title and most of the text is
    treated as a page wrapper instead.
    """
    char_counts = Counter()
    for line in lines:
        char_counts[line.scope.furniture] += len(line.text)
    titled_ids = {line.scope.furniture for line in lines if line.scope.block == "h1"}
    wrapper_ids = {0} | {
        element_id
        for element_id in titled_ids
        if 2 * char_counts[element_id] > char_counts.total()
    }
    boilerplate_ids = (line.scope.furniture for line in lines)
    return np.array(
        [
            0 if element_id in wrapper_ids else element_id
            for element_id in boilerplate_ids
        ]
    )


def _compute_line_weights(
    lines: list[_Line], boilerplate_ids: np.ndarray, title_indices: list[int]
) -> np.ndarray:
    """Return a positive content weight for each line, based on its enclosing markup.

    Multiple articles on one page are likely to be teasers, so they share the article weight.
    """
    article_ids = np.array([line.scope.article for line in lines])
    num_articles = len(set(article_ids[boilerplate_ids == 0].tolist()) - {0})
    weights = np.where(article_ids, _ARTICLE_WEIGHT ** (1 / max(num_articles, 1)), 1.0)
    if (
        len(titled_ids := set(article_ids[title_indices].tolist())) == 1
        and 0 not in titled_ids
    ):
        weights[article_ids == titled_ids.pop()] = _TITLED_ARTICLE_WEIGHT
    weights *= [_MAIN_WEIGHT if line.scope.in_main else 1 for line in lines]
    return np.where(boilerplate_ids, _BOILERPLATE_WEIGHT, weights)


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    kernel = np.exp(
        -0.5 * (np.arange(-_RADIUS_LINES, _RADIUS_LINES + 1) / _SIGMA_LINES) ** 2
    )
    return np.convolve(values, kernel / kernel.sum())[_RADIUS_LINES:-_RADIUS_LINES]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal 2-means centroids. Requires at least two values."""
    prefix_sums = np.cumsum(np.sort(values))
    low_counts = np.arange(1, len(values))
    high_counts = len(values) - low_counts
    low_means = prefix_sums[:-1] / low_counts
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / high_counts
    best_split = np.argmax(low_counts * high_counts * (high_means - low_means) ** 2)
    return (low_means[best_split] + high_means[best_split]) / 2


def _find_dense_lines(lines: list[_Line], weights: np.ndarray) -> np.ndarray:
    """Return the indices of lines whose ratio falls in the upper cluster of smoothed ratios.

    A line's smoothed ratio must also reach half the threshold, which excludes most isolated lines
    surrounded by markup. Falls back to the densest line if none qualifies.
    """
    ratios = [(len(line.text) - line.link_chars) / line.tags for line in lines]
    ratios = np.sqrt(np.minimum(ratios, _FULL_RATIO) * weights)
    smoothed = gaussian_smooth(ratios)
    # Append a 0 for the page's head so that a content-only page is not split in two.
    threshold = two_means_threshold(np.append(smoothed, 0))
    density = np.minimum(ratios, 2 * smoothed)
    return np.flatnonzero((density >= min(threshold, density.max())) & (density > 0))


def _find_content_regions(
    lines: list[_Line],
    boilerplate_ids: np.ndarray,
    signatures: dict[int, _ContainerSignature],
) -> list[int]:
    """Return the indices of dense lines in the top-scoring container group and its descendants."""
    title_indices = [
        i
        for i, line in enumerate(lines)
        if line.scope.block == "h1" and not boilerplate_ids[i]
    ]
    titled_ids = {lines[i].scope.container for i in title_indices}
    weights = _compute_line_weights(lines, boilerplate_ids, title_indices)
    scores = Counter()
    dense_indices = _find_dense_lines(lines, weights).tolist()

    def get_group_key(i: int) -> tuple:
        scope = lines[i].scope
        has_title = scope.article in titled_ids and scope.article > 0
        return (
            boilerplate_ids[i],
            signatures[scope.container],
            scope.block in _CONTAINER_TAGS,
            has_title,
        )

    for i in dense_indices:
        scores[get_group_key(i)] += weights[i] * len(lines[i].text)
    # Boilerplate that scores less than one unweighted character does not count as an article.
    if max(scores.values(), default=0) < 1:
        return []
    for i in [
        i
        for i in dense_indices
        if title_indices and i > title_indices[0] and not boilerplate_ids[i]
    ][:1]:
        scores[get_group_key(i)] *= _TITLE_BONUS
    best_key = max(scores, key=scores.get)
    content_ids = {
        lines[i].scope.container for i in dense_indices if get_group_key(i) == best_key
    }
    for container_id, signature in signatures.items():
        if signature.parent in content_ids and signature.tag != "article":
            content_ids.add(container_id)
    content_ids |= titled_ids
    dense_indices = [i for i in dense_indices if boilerplate_ids[i] in (0, best_key[0])]
    return [i for i in dense_indices if lines[i].scope.container in content_ids]


def _select_content_lines(
    lines: list[_Line], signatures: dict[int, _ContainerSignature]
) -> list[_Line]:
    boilerplate_ids = _find_boilerplate(lines)
    dense_indices = _find_content_regions(lines, boilerplate_ids, signatures)
    region_ids = {lines[i].scope.container for i in dense_indices}
    dense_box_ids = region_ids | {lines[i].scope.box for i in dense_indices}
    is_candidate = (boilerplate_ids == 0) | (
        boilerplate_ids == boilerplate_ids[dense_indices].max(initial=0)
    )
    last_index_by_container = {
        line.scope.container: i for i, line in enumerate(lines) if is_candidate[i]
    }
    content_lines, pending_headings, region_end = [], [], -1
    for line_index in np.flatnonzero(is_candidate).tolist():
        line = lines[line_index]
        scope = line.scope
        if scope.container in region_ids:
            region_end = max(region_end, last_index_by_container[scope.container])
        is_sparse = (
            scope.box not in dense_box_ids and line.tags > 2 and scope.block != "h1"
        )
        is_prose = (
            scope.block in _PROSE_TAGS
            and not is_sparse
            and (scope.article or line.tags <= 2)
        )
        is_link_widget = is_sparse and scope.block == "div" and line.link_chars > 0
        if is_link_widget or 2 * line.link_chars > len(line.text) and not is_prose:
            pending_headings = []
        elif line_index <= region_end:
            content_lines += [*pending_headings, line]
            pending_headings = []
        elif scope.block in ("h1", "h2"):
            pending_headings.append(line)
        else:
            pending_headings = [
                heading for heading in pending_headings if heading.scope.block == "h1"
            ]
    return content_lines


def html_to_main_text(html: str) -> str:
    """Return a page's main text in document order, with one block per line."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    content_lines = (
        _select_content_lines(parser.lines, parser.containers) if parser.lines else []
    )
    return "\n".join(line.text for line in content_lines)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each full page's main text as ``text`` and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, and whitespace within a block is collapsed. Null or
    empty pages, and pages without an article, yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Ties between regions go to the first one. Duplicate rows get identical
    results, and other columns may contain any data. Does not trigger a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        texts = [html_to_main_text(page_html) for page_html in html_batch.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return with_arrow_columns(
        pages, [sanitize_text(html)], extract_batch, "text string, n_chars bigint"
    )
