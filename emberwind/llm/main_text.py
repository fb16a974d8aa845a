"""Extract the main content of a web page using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio; menus and link lists have a low one. Each line's ratio is
smoothed with its neighbours', and the lines are clustered into a high (dense) and a low group. The
dense lines locate the content region, which is extracted whole to preserve headings and one-word
paragraphs. Adjacent dense regions are included too, since an ad can split an article unevenly.
Text in links and in elements such as `<nav>` has zero weight. A class or id that suggests menus,
ads or comments only lowers a line's ratio; an initial clustering pass confirms or rejects the hint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwind.llm.html_lines import (
    CONTAINER_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    BoilerplateHint,
    parse_lines,
)
from emberwind.llm.texts import apply_text_kernel, to_utf8_bytes

# Fraction of the dense text that an element must exceed to be the content region.
REGION_SHARE = 0.8
ARTICLE_SHARE = 0.5
# This many link lines with no dense region between them count as a menu, which ends the article.
MENU_LINES = 3
# Next to an article in paragraphs, a lone non-prose line up to this long is an ad or legal notice.
SLOGAN_CHARS = 160
# Ratio weight per hint, and the ratio of a full paragraph, which caps lines with a NAMED hint.
HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1.0,
    BoilerplateHint.MENTIONED: 0.8,
    BoilerplateHint.NAMED: 0.05,
    BoilerplateHint.TAGGED: 0.0,
}
FULL_RATIO = 200


def extract_main_text(pages: DataFrame, smoothing: float = 1.5) -> DataFrame:
    """Add a `text` column with the main content of each page's `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with line feeds in page order. `smoothing` is the Gaussian's standard deviation, in lines.

    A page that is null, empty or has no article yields an empty string. Malformed markup is parsed
    on a best-effort basis, with no length or depth limit. Duplicate rows are preserved, and empty
    input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        decoded_pages = (
            html.decode("utf-8-sig", errors="replace") for html in batch.to_pylist()
        )
        return pa.array(
            [extract_page_text(html, smoothing) for html in decoded_pages], pa.string()
        )

    return pages.withColumn(
        "text",
        apply_text_kernel(lambda: extract_batch, "string", to_utf8_bytes("html")),
    )


def extract_page_text(html: str, smoothing: float = 1.5) -> str:
    """Extract the main text of a single page."""
    lines, elements = parse_lines(html)
    char_counts = np.array([len(line.text) - line.link_chars for line in lines])
    raw_ratios = char_counts / np.array([max(line.n_tags, 1) for line in lines])
    is_prose = np.array(
        [elements[line.block].tag in PROSE_TAGS for line in lines], bool
    )
    is_candidate = ~_boilerplate_mask(
        lines, elements, char_counts, raw_ratios, is_prose, smoothing
    )
    char_counts, raw_ratios = is_candidate * char_counts, is_candidate * raw_ratios
    if not char_counts.any():
        return ""
    smoothed_ratios = gaussian_smooth(raw_ratios, smoothing)
    threshold = cluster_threshold(smoothed_ratios[char_counts > 0])
    is_dense = (char_counts > 0) & (smoothed_ratios >= threshold)
    is_link = np.array([2 * line.link_chars > len(line.text) for line in lines])

    region = _find_content_region(lines, elements, char_counts * is_dense)
    sections = _assign_sections(region, elements)
    grouped = groupby(
        np.flatnonzero(is_candidate).tolist(), lambda n: sections[lines[n].block]
    )
    runs = [(section, list(line_indices)) for section, line_indices in grouped]
    main_run = [section for section, _ in runs].index(region)
    # Smoothing boosts slogans and legal notices near an article and penalizes paragraphs near ads,
    # so non-prose text must also be dense before smoothing, or else reach the cluster centroid.
    is_raw_dense = raw_ratios >= threshold
    is_content = np.where(
        is_prose,
        is_dense | is_raw_dense,
        (is_dense & is_raw_dense) | (raw_ratios >= 2 * threshold),
    )
    is_content &= ~is_link
    is_mostly_prose = (
        2 * (char_counts * is_prose)[runs[main_run][1]].sum()
        > char_counts[runs[main_run][1]].sum()
    )

    def select_content_lines(
        section: int, line_indices: list[int], seed_mask: np.ndarray
    ) -> list[int]:
        keep_all = elements[section].tag in ("article", "main")
        return (
            line_indices
            if keep_all
            else _expand_dense_range(line_indices, lines, elements, seed_mask)
        )

    def is_slogan(line_indices: list[int]) -> bool:
        is_lone_non_prose = len(line_indices) == 1 and not is_prose[line_indices[0]]
        return (
            is_lone_non_prose
            and char_counts[line_indices[0]] <= SLOGAN_CHARS
            and is_mostly_prose
        )

    def iter_adjacent_lines(outward_runs: list[tuple[int, list[int]]]) -> Iterator[int]:
        n_links = 0
        for section, line_indices in outward_runs:
            # Content in an <article> can only continue in another <article>.
            can_continue = (
                elements[region].tag != "article" or elements[section].tag == "article"
            )
            if (
                can_continue
                and is_content[line_indices].any()
                and not is_slogan(line_indices)
            ):
                n_links = 0
                yield from select_content_lines(
                    section, line_indices, is_content | is_dense
                )
            elif (n_links := n_links + is_link[line_indices].sum()) >= MENU_LINES:
                return

    selected = select_content_lines(*runs[main_run], is_dense)
    selected = sorted(
        [
            *iter_adjacent_lines(runs[:main_run][::-1]),
            *selected,
            *iter_adjacent_lines(runs[main_run + 1 :]),
        ]
    )
    return "\n".join(lines[n].text for n in selected if is_prose[n] or not is_link[n])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter, renormalizing the weights at the edges."""
    radius = math.ceil(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(values, weights) / np.convolve(np.ones(len(values)), weights)
    return smoothed[radius:-radius]


def cluster_threshold(values: np.ndarray, threshold: float = 0.0) -> float:
    """Raise `threshold` to the 2-means cluster boundary, with the lower centroid fixed at zero."""
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _boilerplate_mask(
    lines: list[Line],
    elements: list[Element],
    char_counts: np.ndarray,
    ratios: np.ndarray,
    is_prose: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    """Flag lines under a boilerplate hint that is confirmed by clustering the weighted ratios.

    A hint is rejected if its element still contains most of the dense text. A `MENTIONED` hint is
    also rejected if its element has any dense text within the content region.
    """
    hints = _resolve_boilerplate_hints(elements)
    inherited_hints = _max_over_ancestors(hints, elements)
    line_elements = [line.holder for line in lines]
    line_hints = np.array(
        [inherited_hints[element_index] for element_index in line_elements], int
    )
    # If an <article> has no strong hint, elements named as boilerplate need not be searched.
    has_article = any(
        e.tag == "article" and hint < BoilerplateHint.NAMED
        for e, hint in zip(elements, inherited_hints)
    )
    is_candidate = (
        line_hints < (BoilerplateHint.NAMED if has_article else BoilerplateHint.TAGGED)
    ) & (char_counts > 0)
    if not line_hints[is_candidate].any():
        return line_hints > BoilerplateHint.NONE

    ratios = np.where(
        line_hints == BoilerplateHint.NAMED, np.minimum(ratios, FULL_RATIO), ratios
    )
    ratios = is_candidate * ratios * [HINT_WEIGHTS[hint] for hint in line_hints]
    smoothed = gaussian_smooth(ratios, smoothing)
    threshold = cluster_threshold(
        smoothed[is_candidate], smoothed[is_candidate].max() / 4
    )
    is_dense_prose = (
        is_prose & (line_hints < BoilerplateHint.NAMED) & (smoothed >= threshold)
    )
    dense_chars = char_counts * (is_dense_prose | (ratios >= threshold))
    subtree_chars = _subtree_sums(
        np.bincount(line_elements, dense_chars, len(elements)).tolist(), elements
    )
    region = _find_content_region(lines, elements, dense_chars)
    region_mask = _max_over_ancestors(
        [index == region for index in range(len(elements))], elements
    )
    is_confirmed = [
        hint > BoilerplateHint.NONE
        and not (
            2 * n_chars > subtree_chars[0]
            or (hint == BoilerplateHint.MENTIONED and in_region and n_chars)
        )
        for hint, n_chars, in_region in zip(hints, subtree_chars, region_mask)
    ]
    return np.array(_max_over_ancestors(is_confirmed, elements))[line_elements]


def _resolve_boilerplate_hints(elements: list[Element]) -> list[BoilerplateHint]:
    """Return each element's boilerplate hint, clearing it on elements that enclose the article."""
    main_counts, article_counts, h1_counts = (
        _subtree_sums([element.tag == tag for element in elements], elements)
        for tag in ("main", "article", "h1")
    )
    return [
        (
            BoilerplateHint.NONE
            if n_main or (n_h1 and (n_article or element.tag == "form"))
            else element.mark
        )
        for element, n_main, n_article, n_h1 in zip(
            elements, main_counts, article_counts, h1_counts
        )
    ]


def _find_content_region(
    lines: list[Line], elements: list[Element], weights: np.ndarray
) -> int:
    """Find the article with most of the weight, or else the innermost container with nearly all."""
    element_weights = np.bincount(
        [line.block for line in lines], weights, len(elements)
    )
    subtree_weights = _subtree_sums(element_weights.tolist(), elements)
    for tags, min_share in (
        (("article",), ARTICLE_SHARE),
        (CONTAINER_TAGS, REGION_SHARE),
    ):
        for index in reversed(range(len(elements))):
            if (
                elements[index].tag in tags
                and subtree_weights[index] > min_share * subtree_weights[0]
            ):
                return index
    return 0


def _assign_sections(region: int, elements: list[Element]) -> list[int]:
    """Map each element to its section: the region, or its outermost container beside the region.

    An element in neither is mapped to its lowest common ancestor with the region.
    """
    ancestors, index = set(), region
    while index:
        index = elements[index].parent
        ancestors.add(index)
    sections = list(range(len(elements)))
    for index, element in enumerate(elements):
        parent_section = sections[element.parent]
        if index not in ancestors and not (
            parent_section in ancestors and element.tag in CONTAINER_TAGS
        ):
            sections[index] = parent_section
    return sections


def _expand_dense_range(
    line_indices: list[int],
    lines: list[Line],
    elements: list[Element],
    is_dense: np.ndarray,
) -> list[int]:
    """Return the range from the first dense line to the last, plus adjacent prose and lists."""

    def can_include(position: int) -> bool:
        line = lines[line_indices[position]]
        is_bare_text = line.block == 0 or elements[line.block].tag in CONTAINER_TAGS - {
            "td"
        }
        return not is_bare_text and 2 * line.link_chars <= len(line.text)

    first, last = np.flatnonzero(is_dense[line_indices])[[0, -1]]
    while first > 0 and can_include(first - 1):
        first -= 1
    while last + 1 < len(line_indices) and can_include(last + 1):
        last += 1
    return line_indices[first : last + 1]


def _subtree_sums(values: list, elements: list[Element]) -> list:
    for index in range(len(elements) - 1, 0, -1):
        values[elements[index].parent] += values[index]
    return values


def _max_over_ancestors(values: list, elements: list[Element]) -> list:
    """Return the maximum value over each element and its ancestors."""
    values = list(values)
    for index, element in enumerate(elements):
        values[index] = max(values[index], values[element.parent])
    return values
