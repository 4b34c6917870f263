"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (WWW 2010). Articles have a high text-to-tag
ratio and boilerplate a low one. Per-line ratios are smoothed with a Gaussian kernel and split into two clusters, and
runs of lines in the upper cluster form the content regions. Two extensions handle modern pages: text in links and in
elements marked as boilerplate counts as markup, and regions are aligned to their enclosing elements, so that an
article keeps its headings and short paragraphs.

Pages are processed independently, so the job runs in a single pass without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import flag_run_starts
from orderloom.llm.html_lines import Element, LineReader

_SMOOTHING_SIGMA = 1.0
_KERNEL_RADIUS = 3
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / _SMOOTHING_SIGMA) ** 2
)
# Regions with less than this fraction of the largest region's text are treated as notices or teasers.
_MIN_REGION_RATIO = 0.25


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return `pages` with `text` set from `html` by `extract_main_text` and `n_chars` as its length in code points."""
    return pages.withColumn("text", extract_main_text("html")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_main_text(html: Column | str) -> Column:
    """Extract the article's blocks in document order, one per line, with entities decoded and whitespace collapsed.

    The whole page is parsed, however long or malformed. Null pages and pages without an article return ''.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py() or "") for page in pages], pa.string()
        )

    return F.arrow_udf(extract, "string")(html)


def extract_article_text(html: str) -> str:
    reader = LineReader()
    reader.feed(html.removeprefix("\ufeff"))
    reader.close()
    if not reader.lines:
        return ""
    elements, (texts, *numeric_fields) = reader.elements, zip(*reader.lines)
    lengths, (link_chars, tag_counts, element_ids) = np.array(
        [len(text) for text in texts]
    ), np.array(numeric_fields)
    is_eligible = ~_flag_boilerplate(elements, element_ids, lengths)[element_ids]
    plain_chars = (lengths - link_chars) * is_eligible
    if not plain_chars.any():
        return ""
    is_content = (
        flag_content_regions(plain_chars / tag_counts, plain_chars) & is_eligible
    )
    is_prose = is_eligible & (2 * plain_chars > lengths)
    if article_id := _find_article_element(
        elements, element_ids, plain_chars * is_content
    ):
        keep_mask = _propagate_to_descendants(
            elements, np.arange(len(elements)) == article_id
        )[element_ids] & (is_content | is_prose)
    else:
        container_ids = np.array([element.container for element in elements])[
            element_ids
        ]
        keep_mask = is_content & (plain_chars > 0) | is_prose & np.isin(
            container_ids, container_ids[is_content & is_prose]
        )
    return "\n".join(text for text, keep in zip(texts, keep_mask.tolist()) if keep)


def flag_content_regions(ratios: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Flag lines in large runs whose smoothed text-to-tag ratio falls in the upper of two clusters."""
    smoothed = np.convolve(np.log1p(ratios), _GAUSSIAN_KERNEL)[
        _KERNEL_RADIUS:-_KERNEL_RADIUS
    ]
    is_dense = smoothed >= _cluster_threshold(smoothed)
    region_ids = np.cumsum(flag_run_starts(is_dense))
    region_sizes = np.bincount(region_ids, sizes * is_dense)
    return (
        is_dense & (region_sizes >= _MIN_REGION_RATIO * region_sizes.max())[region_ids]
    )


def _cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) threshold with the lower centroid fixed at zero, so all-content pages stay intact."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _flag_boilerplate(
    elements: Sequence[Element], element_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Flag boilerplate elements and their descendants.

    Boilerplate markers are ignored on page wrappers, which contain `main` or both an `h1` and most of the text.
    """
    has_most_text = 2 * _sum_line_sizes(elements, element_ids, lengths) > lengths.sum()
    is_page_wrapper = has_most_text & _subtree_contains(
        elements, "h1"
    ) | _subtree_contains(elements, "main")
    return _propagate_to_descendants(
        elements,
        np.array([element.is_furniture for element in elements]) & ~is_page_wrapper,
    )


def _find_article_element(
    elements: Sequence[Element], element_ids: np.ndarray, sizes: np.ndarray
) -> int | None:
    """Return the index of the element enclosing the main content, or None if there is none.

    Prefer an article with the headline and some content, since replies may be longer than the article itself.
    Otherwise, use the innermost `article` or `main` holding most of the content, then the innermost container
    holding both the headline and most of the content.
    """
    kinds = np.array([element.kind for element in elements])
    has_headline = _subtree_contains(elements, "h1")
    content_sizes = _sum_line_sizes(elements, element_ids, sizes)
    if (article_sizes := content_sizes * (has_headline & (kinds == "article"))).any():
        return int(article_sizes.argmax())
    for is_candidate in (
        (kinds == "article") | (kinds == "main"),
        has_headline & np.isin(kinds, ["div", "section", "td"]),
    ):
        if len(
            enclosing_ids := np.flatnonzero(
                is_candidate & (2 * content_sizes > sizes.sum())
            )
        ):
            return int(enclosing_ids[-1])
    return None


def _subtree_contains(elements: Sequence[Element], kind: str) -> np.ndarray:
    return _subtree_sums(elements, [element.kind == kind for element in elements]) > 0


def _sum_line_sizes(
    elements: Sequence[Element], element_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the `sizes` of the lines in each element's subtree."""
    return _subtree_sums(
        elements, np.bincount(element_ids, sizes, len(elements)).tolist()
    )


def _subtree_sums(elements: Sequence[Element], values: list) -> np.ndarray:
    for index in range(len(elements) - 1, 0, -1):
        values[elements[index].parent] += values[index]
    return np.array(values)


def _propagate_to_descendants(
    elements: Sequence[Element], flags: np.ndarray
) -> np.ndarray:
    propagated = flags.tolist()
    for index, element in enumerate(elements):
        propagated[index] |= propagated[element.parent]
    return np.array(propagated)
