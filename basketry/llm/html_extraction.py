"""Extract the main text of web pages using smoothed text-to-tag ratios (Weninger et al., 2010).

1. Compute characters per tag for each line, excluding link text and marked boilerplate.
2. Smooth the ratios with a Gaussian kernel, so each line is scored together with its neighbours.
3. Find the threshold between dense and sparse lines with two-means clustering.
4. Expand the dense regions to their common ancestor and up to their title. This keeps all sections
   of split content, including its lead, headings and one-word paragraphs. If an article contains
   the page title and enough of the dense text, the content starts at that article.
"""

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame

from basketry.llm.html_lines import Container, Line, parse_lines
from basketry.llm.texts import map_texts
from basketry.validation import require_columns


def _text_to_tag_ratio(line: Line) -> float:
    return (
        0
        if line.furniture
        else max(len(line.text) - line.linked, 0) / max(line.tags, 1)
    )


def smoothed_ratios(lines: list[Line], sigma: float) -> np.ndarray:
    """Return the lines' text-to-tag ratios, smoothed with a Gaussian kernel of `sigma` lines."""
    ratios = list(map(_text_to_tag_ratio, lines))
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the two-means threshold for `values`, with the lower centroid fixed at zero."""
    threshold, upper_cluster = 0.0, values
    while (midpoint := upper_cluster.mean() / 2) > threshold:
        threshold = midpoint
        upper_cluster = values[values > midpoint]
    return threshold


def _find_enclosing_container(
    container: Container, cache: dict[Container, Container]
) -> Container:
    """Return the article enclosing `container`, or else the nearest multi-line container."""
    path = []
    while container is not None and container not in cache:
        path.append(container)
        container = container.parent
    enclosing = cache.get(container)
    for node in reversed(path):
        is_candidate = node.tag in ("article", "main") or node.stop - node.first > 1
        if enclosing is None or (enclosing.tag != "article" and is_candidate):
            enclosing = node
        cache[node] = enclosing
    return enclosing


def _contains(outer: Container, inner: Container) -> bool:
    return outer.first <= inner.first and inner.stop <= outer.stop


def _find_article_start(
    lines: list[Line], containers: list[Container], dense_indices: list[int]
) -> int:
    """Return the first line index of the article that starts the main content, or 0 if none does.

    The page's first heading must be an h1 in that article, and the articles from there on must
    have at least a quarter as much dense text as the largest region.
    """
    title_idx = next(
        (i for i, line in enumerate(lines) if line.heading and not line.furniture), None
    )
    if (
        title_idx is None
        or lines[title_idx].heading != "h1"
        or containers[title_idx].tag != "article"
    ):
        return 0
    start = containers[title_idx].first
    char_counts = Counter()
    for i in dense_indices:
        char_counts[containers[i]] += max(len(lines[i].text) - lines[i].linked, 0)
    article_chars = sum(
        n for c, n in char_counts.items() if c.tag == "article" and c.first >= start
    )
    return (
        start if article_chars and 4 * article_chars >= max(char_counts.values()) else 0
    )


def _find_common_ancestor(regions: list[Container]) -> Container:
    """Return the regions' lowest common ancestor, or just their span if it is the whole page."""
    span = Container(
        "", None, min(r.first for r in regions), max(r.stop for r in regions)
    )
    ancestor = regions[0]
    while not _contains(ancestor, span):
        ancestor = ancestor.parent
    return span if ancestor.tag in ("", "body") else ancestor


def _extend_to_title(
    lines: list[Line], containers: list[Container], content: Container
) -> int:
    """Return the content's start index, extended to a heading directly above it or an outer h1."""
    if (
        containers[content.first].tag == "article"
        and lines[content.first].heading == "h1"
    ):
        return content.first
    preceding_indices = [i for i in range(content.first) if not lines[i].furniture]
    content_lines = lines[content.first : content.stop]
    if not any(line.heading == "h1" and not line.furniture for line in content_lines):
        for i in reversed(preceding_indices):
            if lines[i].heading == "h1" and _contains(
                containers[i].parent or containers[i], content
            ):
                return i
    return content.first - bool(content.first and lines[content.first - 1].heading)


def select_content_lines(lines: list[Line], sigma: float = 1.0) -> list[Line]:
    """Return the lines of the main text, in document order."""
    if not lines:
        return []
    ratios = smoothed_ratios(lines, sigma)
    threshold = cluster_threshold(ratios)
    dense_indices = [
        i for i in np.flatnonzero(ratios > threshold).tolist() if not lines[i].furniture
    ]
    if not dense_indices:
        return []
    cache = {}
    containers = [_find_enclosing_container(line.container, cache) for line in lines]
    article_start = _find_article_start(lines, containers, dense_indices)
    dense_indices = [i for i in dense_indices if i >= article_start]
    regions = [
        containers[i] for i in dense_indices if _text_to_tag_ratio(lines[i]) > threshold
    ]
    content = _find_common_ancestor(regions or [containers[i] for i in dense_indices])
    has_article = any(region.tag == "article" for region in regions)
    start = _extend_to_title(lines, containers, content)
    stop = content.stop
    # For lines that are dense only after smoothing, include their whole container, unless it is
    # a teaser article or a wrapper around the main content.
    for i in dense_indices:
        if _contains(container := containers[i], content):
            start, stop = min(start, i), max(stop, i + 1)
        elif has_article or container.tag != "article":
            start = min(start, container.first)
            stop = max(stop, container.stop)
    content_slice = slice(max(start, article_start), stop)
    return [
        line
        for line, container in zip(lines[content_slice], containers[content_slice])
        if not line.furniture
        and (
            container.tag == "article"
            or line.heading
            or 5 * line.linked < 4 * len(line.text)
        )
    ]


def main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract the main text of an HTML column as newline-separated blocks in document order."""
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")

    def extract(page: str) -> str:
        return "\n".join(
            line.text for line in select_content_lines(parse_lines(page), sigma)
        )

    return map_texts(html, lambda pages: list(map(extract, pages)), "string")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the `html` column of `pages` with the extracted `text`, overwriting any existing one.

    The text is empty if the HTML is null, empty or only boilerplate. Malformed markup is parsed
    on a best-effort basis. The result depends only on `html`, so duplicate rows and null ids need
    no special handling, and there is no shuffle.
    """
    require_columns(pages, ["html"], "pages")
    return pages.withColumn("text", main_text("html", sigma)).drop("html")
