"""Main text extraction from web pages, by pruning low-importance branches of the DOM tree."""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, sha2, struct, substring, unhex

from lexmill.llm.batches import other_columns, text_or_empty, with_arrow_columns
from lexmill.llm.page_tree import PageTree, parse_page
from lexmill.llm.style_tree import (
    broadcast_importance,
    content_path,
    page_importance,
    site_importance,
)
from lexmill.llm.urls import extract_host
from lexmill.plans.joins import fits_broadcast, join_lookup, materialize_sized
from lexmill.plans.partitioning import ensure_min_parallelism

# Minimum fraction of a page's informative text needed to qualify as the main content, for an
# untitled article element and for any other element with a title, respectively.
MIN_ARTICLE_RATIO = 0.25
MIN_TITLED_RATIO = 0.5
# Importance floor for content detection, so that it still works on sites with only template text.
MIN_IMPORTANCE = 0.01


@dataclass(frozen=True)
class PruningSettings:
    """The minimum importance to keep a branch, and the minimum page count to score it."""

    threshold: float = 0.3
    least_pages: int = 3

    def __post_init__(self) -> None:
        if self.least_pages < 2:
            raise ValueError("a template takes two pages or more")


class _MainContent(NamedTuple):
    """The main content element, whether it holds all main text, and whether markup declares it."""

    element: int
    is_whole: bool
    is_declared: bool


def extract_main_text(
    pages: DataFrame, settings: PruningSettings = PruningSettings()
) -> DataFrame:
    """Replace ``html`` with its main ``text``, one line per block, and its length ``n_chars``.

    A branch's importance comes from the style tree of the ``url``'s host, and defaults to 1 if it
    appears on fewer than ``least_pages`` pages. Entropy cannot distinguish content from menus, ads
    or comments that vary on every page, so the importance is scaled by the fraction of non-link
    text. It is 0 for branches that the markup identifies as boilerplate, and for those outside a
    detected article.

    Null or empty HTML yields an empty string, and malformed or very long HTML is parsed in full.
    Pages without a host are scored individually, without site statistics.
    """
    passthrough = struct(*other_columns(pages, ["html", "text", "n_chars"])).alias(
        "others"
    )
    site = extract_host("url").alias("site")
    html = text_or_empty("html").alias("html")
    # No unique row ID is needed: pages are keyed by a 128-bit digest, which duplicates share.
    page_key = substring(unhex(sha2(concat_ws("/", "site", "html"), 256)), 1, 16)
    keyed_pages = (
        ensure_min_parallelism(pages)
        .select(site, html, passthrough)
        .withColumn("page", page_key)
    )
    pages_with_host = keyed_pages.filter("site != ''")
    importance, size = materialize_sized(
        site_importance(pages_with_host, settings.least_pages)
    )
    input_cols, lookup_scores = ["html", "site"], None
    if fits_broadcast(pages.sparkSession, size):
        lookup_scores = broadcast_importance(importance)
    else:
        page_scores, size = materialize_sized(
            page_importance(pages_with_host, importance)
        )
        keyed_pages = join_lookup(keyed_pages, page_scores, "page", "left", size=size)
        input_cols += ["paths", "branches", "leaves"]

    def extract_batch(*columns: pa.Array) -> tuple:
        texts = []
        for html, site, *joined in zip(*(column.to_pylist() for column in columns)):
            tree = parse_page(html, site)
            paths, branch_scores, leaf_scores = (
                lookup_scores(tree)
                if lookup_scores
                else (values or () for values in joined)
            )
            path_scores = dict(zip(paths, branch_scores)) | dict(
                zip(map(content_path, paths), leaf_scores)
            )
            texts.append(prune(tree, path_scores, settings.threshold))
        return texts, list(map(len, texts))

    extracted = with_arrow_columns(
        keyed_pages, extract_batch, "text string, n_chars long", *map(col, input_cols)
    )
    return extracted.select("others.*", "text", "n_chars")


def prune(tree: PageTree, path_scores: dict[int, float], threshold: float) -> str:
    """Return the page text, excluding branches and leaves with importance below the threshold.

    The main content element and its ancestors are never pruned as whole branches.
    """
    elements = tree.elements
    chars = tree.by_element(len(block.text) for block in tree.blocks)
    non_link_chars = tree.by_element(
        len(block.text) - block.link_chars for block in tree.blocks
    )
    leaf_scores = [
        path_scores.get(content_path(element.path), 1.0) for element in elements
    ]
    weighted_chars = [
        size * max(score, MIN_IMPORTANCE)
        for size, score in zip(non_link_chars, leaf_scores)
    ]
    content_index, is_whole, is_declared = _find_content(tree, weighted_chars)
    if (
        path_scores.get(elements[content_index].path, 1.0) < threshold
        and leaf_scores[content_index] < threshold
    ):
        # Even the main content repeats, so the pages are duplicates and cannot reveal a template.
        path_scores, leaf_scores = {}, [1.0] * len(elements)

    ancestors = _get_ancestors(tree, content_index)
    branch_chars = tree.branch_totals(chars)
    branch_non_link_chars = tree.branch_totals(non_link_chars)
    in_content = [content_index == 0]
    keep_mask = [True]
    for index, element in enumerate(elements[1:], 1):
        in_content.append(index == content_index or in_content[element.parent])
        in_article = in_content[index] and is_declared
        is_non_content = (is_whole and not in_content[index]) or (
            element.is_header and not in_article
        )
        if index in ancestors or (
            in_article and not element.label and not element.is_furniture
        ):
            importance = 1.0
        elif element.is_furniture or is_non_content:
            importance = 0.0
        else:
            importance = path_scores.get(element.path, 1.0) * _safe_ratio(
                branch_non_link_chars, branch_chars, index
            )
        keep_mask.append(keep_mask[element.parent] and importance >= threshold)

    def should_keep_direct_text(index: int) -> bool:
        if (
            is_declared
            or index == content_index
            or (is_whole and not in_content[index])
        ):
            return in_content[index]
        return (
            leaf_scores[index] * _safe_ratio(non_link_chars, chars, index) >= threshold
        )

    blocks = (block for block in tree.blocks if keep_mask[block.element])
    return "\n".join(
        block.text for block in blocks if should_keep_direct_text(block.element)
    )


def _find_content(tree: PageTree, weighted_chars: list[float]) -> _MainContent:
    """Find an article or main element, else a titled section, else the most informative leaf."""
    elements, in_boilerplate = tree.elements, [False]
    for element in elements[1:]:
        in_boilerplate.append(element.is_furniture or in_boilerplate[element.parent])
    content_chars = [
        0 if is_boilerplate else size
        for size, is_boilerplate in zip(weighted_chars, in_boilerplate)
    ]
    totals = tree.branch_totals(weighted_chars)
    content_totals = tree.branch_totals(content_chars)
    title_counts = tree.branch_totals([element.has_title for element in elements])

    def is_content_candidate(index: int) -> bool:
        if in_boilerplate[index]:
            return title_counts[index] > 0 and totals[index] > content_totals[0]
        qualifies = (
            title_counts[index] > 0
            or content_totals[index] >= MIN_ARTICLE_RATIO * content_totals[0]
        )
        return qualifies and content_totals[index] > 0

    for tag in ("article", "main"):
        candidates = [
            i
            for i, element in enumerate(elements)
            if element.tag == tag and is_content_candidate(i)
        ]
        if candidates:
            best_index = max(
                candidates,
                key=lambda i: (title_counts[i] > 0, not in_boilerplate[i], totals[i]),
            )
            return _MainContent(best_index, is_whole=True, is_declared=True)
    block_counts = tree.branch_totals(tree.by_element(1 for _ in tree.blocks))
    for index, element in enumerate(elements):
        is_titled = (
            element.has_title and not element.is_header and block_counts[index] > 1
        )
        if (
            is_titled
            and is_content_candidate(index)
            and totals[index] > MIN_TITLED_RATIO * content_totals[0]
        ):
            return _MainContent(index, is_whole=True, is_declared=False)
    leaf_index = max(
        range(len(elements)),
        key=lambda i: content_chars[i] * (not elements[i].is_header),
    )
    return _MainContent(leaf_index, is_whole=False, is_declared=False)


def _get_ancestors(tree: PageTree, index: int) -> set[int]:
    ancestors = {index}
    while index:
        index = tree.elements[index].parent
        ancestors.add(index)
    return ancestors


def _safe_ratio(
    numerators: list[float], denominators: list[float], index: int
) -> float:
    return numerators[index] / denominators[index] if denominators[index] else 0.0
