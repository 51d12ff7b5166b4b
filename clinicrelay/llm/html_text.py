"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010. Each page is parsed
into lines, one per text block. The per-line ratios of characters to tags are smoothed with a
Gaussian kernel, and clustering finds the threshold between dense and sparse lines. The region with
most of the dense text is selected as the article, including its headings and short lines.

Comments and ads can be as dense as the article, so text that the markup identifies as boilerplate
is excluded from the character counts, as is link text.
"""

from collections import Counter
from itertools import compress, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicrelay.llm.frames import make_text_udf
from clinicrelay.llm.html_lines import Line, LineReader

# Weight of a sparse line relative to a dense one, and the score multiplier for a region that is
# marked up as the article or follows the main heading.
_SPARSE_WEIGHT, _ARTICLE_BONUS = 0.05, 4
_MENU_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add each page's article as ``text`` and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with two newlines. ``sigma`` is the width of the smoothing kernel, in lines.

    Rows are processed independently, and malformed HTML is parsed on a best-effort basis. Null,
    empty and boilerplate-only pages produce an empty string.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html, sigma) for html in htmls.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(html_col)
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines = LineReader().read(html)
    text_lengths = np.array(
        [0 if line.furniture else len(line.text) - line.linked for line in lines]
    )
    if not text_lengths.any():
        return ""
    is_dense = mark_dense_lines(
        text_lengths / [max(line.tags, 1) for line in lines], sigma
    )
    is_content = [not line.furniture for line in lines]
    article = _select_article_lines(
        list(compress(lines, is_content)),
        text_lengths[is_content],
        is_dense[is_content],
    )
    return "\n\n".join(line.text for line in _drop_menu_lines(article))


def mark_dense_lines(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the text-to-tag ratios and return a mask of the lines in the upper of two clusters.

    The lower centroid is fixed at zero to avoid splitting a page that is all content. Ratios are
    log-scaled so that one very long paragraph does not dominate.
    """
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(np.log1p(ratios), kernel / kernel.sum())[radius:-radius]
    is_dense = smoothed >= smoothed.max() / 2
    while (
        expanded_mask := smoothed >= smoothed[is_dense].mean() / 2
    ).sum() > is_dense.sum():
        is_dense = expanded_mask
    return is_dense


def _select_article_lines(
    lines: list[Line], text_lengths: np.ndarray, is_dense: np.ndarray
) -> list[Line]:
    """Return the lines from the article's title through its last block."""
    weights = np.where(is_dense, text_lengths, text_lengths * _SPARSE_WEIGHT)
    main_groups = _find_main_container_groups(lines, weights, is_dense)
    in_article = np.array([line.container.family in main_groups for line in lines]) & (
        text_lengths > 0
    )
    if None in main_groups:
        # No container encloses the article, so use sparse non-article lines as its boundaries.
        segment_ids = np.cumsum(~is_dense & ~in_article)
        in_article &= (
            segment_ids == np.bincount(segment_ids, weights * in_article).argmax()
        )
    best_line = lines[(weights * in_article).argmax()]
    content_containers = {
        line.container
        for line in [best_line, *compress(lines, is_dense & (text_lengths > 0))]
    }
    in_article &= [
        line.container in content_containers and line.box in (None, best_line.box)
        for line in lines
    ]
    first, last = np.flatnonzero(in_article)[[0, -1]]
    # The title often sits just outside the element that contains the paragraphs.
    if first and lines[first - 1].heading and lines[first].heading != "h1":
        first -= 1
    return lines[first : last + 1] + _find_trailing_blocks(
        lines[last + 1 :], lines[last].container.end
    )


def _find_trailing_blocks(
    remaining_lines: list[Line], container_end: int
) -> list[Line]:
    """Return the trailing tables, code blocks and sections within the article's container."""
    trailing = list(
        takewhile(
            lambda line: line.inset and line.number < container_end, remaining_lines
        )
    )
    while trailing and (
        trailing[-1].heading or trailing[-1].linked >= len(trailing[-1].text)
    ):
        trailing.pop()
    return trailing


def _find_main_container_groups(
    lines: list[Line], weights: np.ndarray, is_dense: np.ndarray
) -> set:
    """Return the container group with the most dense text, plus its introduction's group if any."""
    title_idx = max(
        (i for i, line in enumerate(lines) if line.heading == "h1"), default=len(lines)
    )
    groups_after_title = (
        lines[i].container.family
        for i in range(title_idx + 1, len(lines))
        if is_dense[i]
    )
    intro_group = next(groups_after_title, None)
    scores = Counter()
    container_by_group = {}
    for container, weight in zip((line.container for line in lines), weights.tolist()):
        scores[container.family] += weight * (
            _ARTICLE_BONUS if container.declared else 1
        )
        container_by_group[container.family] = container
    best_container = container_by_group[max(scores, key=scores.get)]
    if (
        intro_group
        and best_container.parent
        and best_container.parent.family == intro_group
    ):
        return {intro_group, best_container.family}
    if intro_group:
        scores[intro_group] *= _ARTICLE_BONUS
    return {max(scores, key=scores.get)}


def _drop_menu_lines(lines: list[Line]) -> list[Line]:
    """Drop lines with high link density, except for an isolated line with a single link."""
    link_counts = [
        line.links * (line.linked >= _MENU_LINK_DENSITY * len(line.text))
        for line in lines
    ]
    windows = zip(lines, [0, *link_counts], link_counts, [*link_counts[1:], 0])
    return [
        line
        for line, before, current, after in windows
        if not current or before + current + after == 1
    ]
