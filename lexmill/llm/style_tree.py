"""Build a site style tree by merging a host's page trees, and score each branch's importance.

Content that varies across pages is informative; content that repeats is template. See Yi, Liu and
Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003. Trees are merged by grouping
on element paths, so no single task holds all pages of a host or all nodes of a large tree.
"""

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.llm.batches import to_record_batches, iter_slices, with_arrow_columns
from lexmill.llm.page_tree import PageTree, hash_int64, parse_page
from lexmill.llm.skew import join_salted
from lexmill.plans.workspace import materialize

# The weight of content in a branch's importance is ATTENUATION ** (number of styles).
ATTENUATION = 0.9
NO_PARENT = -1
# Approximate number of a site's nodes scored together. Larger trees need more tasks and steps.
PART_NODES = 100_000

FEATURE_KEY_FIELDS = {
    "site": pa.string(),
    "path": pa.int64(),
    "parent": pa.int64(),
    "depth": pa.int32(),
    "is_style": pa.bool_(),
    "feature": pa.int64(),
}
FEATURES_SCHEMA = pa.schema(
    FEATURE_KEY_FIELDS | {"pages": pa.int64(), "chars": pa.int64()}
)
IMPORTANCE_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "path": pa.int64(),
        "parent": pa.int64(),
        "branch": pa.float32(),
        "leaf": pa.float32(),
        "template_chars": pa.float64(),
    }
)


def content_path(path: int) -> int:
    """Return the path of the leaf that holds an element's own text."""
    return ~path


def site_importance(pages: DataFrame, min_pages: int) -> DataFrame:
    """Compute ``branch`` and ``leaf`` importance, from 0 to 1, for each ``site`` and ``path``.

    A site's tree includes the elements found in the ``html`` of at least ``min_pages`` pages. Trees
    are scored bottom-up, and each step passes its template character counts to the next.
    """
    node_stats = materialize(_aggregate_nodes(pages).where(col("pages") >= min_pages))
    observation = Observation()
    nodes = materialize(
        _with_steps(node_stats).observe(observation, F.max("step").alias("steps"))
    )

    step_scores = [_score_nodes(nodes.where("step = 1").withColumn("below", lit(0.0)))]
    for step in range(2, (observation.get["steps"] or 1) + 1):
        children = step_scores[-1].groupBy("site", col("parent").alias("path"))
        child_totals = children.agg(F.sum("template_chars").alias("below"))
        step_nodes = nodes.where(col("step") == step)
        step_scores.append(
            _score_nodes(step_nodes.join(child_totals, ["site", "path"], "left"))
        )
    return reduce(DataFrame.union, step_scores).select("site", "path", "branch", "leaf")


def broadcast_importance(importance: DataFrame) -> Callable[[PageTree], list[list]]:
    """Broadcast a small table and return a lookup from page tree to ``page_importance`` arrays."""
    # Path hashes include the site name, so the path alone is a sufficient lookup key.
    table = importance.select("path", "branch", "leaf").toArrow().sort_by("path")
    arrays = [column.to_numpy() for column in table.columns]
    broadcast = importance.sparkSession.sparkContext.broadcast(arrays)

    def look_up(tree: PageTree) -> list[list]:
        paths = np.array([element.path for element in tree.elements])
        start, end = (
            broadcast.value[0].searchsorted(paths, side) for side in ("left", "right")
        )
        return [column[start[start < end]].tolist() for column in broadcast.value]

    return look_up


def page_importance(pages: DataFrame, importance: DataFrame) -> DataFrame:
    """Return the site tree ``paths`` of each ``page``, with ``branches`` and ``leaves`` scores.

    Rows may share a ``page`` key only if their ``site`` and ``html`` are equal. The size of an
    output row is bounded by its own page's tree, regardless of how many layouts the site has.
    """

    def extract_paths(sources: pa.Array, sites: pa.Array) -> tuple[list]:
        trees = map(parse_page, sources.to_pylist(), sites.to_pylist())
        return ([[element.path for element in tree.elements] for tree in trees],)

    node_key = struct("site", "path").alias("node")
    page_paths = with_arrow_columns(
        pages, extract_paths, "paths array<long>", col("html"), col("site")
    )
    page_paths = materialize(page_paths.select("page", "site", "paths").distinct())
    page_nodes = page_paths.withColumn("path", explode("paths")).select(
        "page", node_key
    )
    matched = join_salted(
        page_nodes,
        importance.select(node_key, "branch", "leaf"),
        "node",
        spread_by="page",
    )
    scores = collect_list(struct("node.path", "branch", "leaf")).alias("own")
    array_exprs = "own.path AS paths", "own.branch AS branches", "own.leaf AS leaves"
    return matched.groupBy("page").agg(scores).selectExpr("page", *array_exprs)


def _aggregate_nodes(pages: DataFrame) -> DataFrame:
    """Aggregate the statistics needed for style and text entropy, per site and element."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["html"])
        ):
            page_counts, char_counts = Counter(), Counter()
            for site, source in zip(rows["site"].to_pylist(), rows["html"].to_pylist()):
                features = _extract_features(parse_page(source, site), site)
                page_counts.update(features.keys())
                char_counts.update(features)
            yield from to_record_batches(
                ((*key, page_counts[key], char_counts[key]) for key in page_counts),
                FEATURES_SCHEMA,
            )

    partial_counts = pages.select("site", "html").mapInArrow(
        count_features, from_arrow_schema(FEATURES_SCHEMA)
    )
    sums = F.sum("pages").alias("pages"), F.sum("chars").alias("chars")
    features = partial_counts.groupBy(*FEATURE_KEY_FIELDS).agg(*sums)
    return features.groupBy("site", "path", "parent", "depth").agg(
        expr("sum(if(is_style, pages, 0)) AS pages"),
        expr("count_if(is_style) AS styles"),
        expr("sum(if(is_style, pages * ln(pages), 0)) AS style_repetition"),
        expr("sum(if(is_style, chars, 0)) AS branch_chars"),
        expr("sum(if(is_style, 0, chars)) AS own_chars"),
        expr("sum(if(is_style, 0, chars * ln(pages))) AS text_repetition"),
    )


def _extract_features(tree: PageTree, site: str) -> Counter:
    """Count the characters under each element's style (its child layout) and in each text block."""
    node_keys = [(site, tree.elements[0].path, NO_PARENT, 0)]
    for element in tree.elements[1:]:
        _, parent, _, depth = node_keys[element.parent]
        node_keys.append((site, element.path, parent, depth + 1))
    totals = tree.branch_totals(
        tree.by_element(len(block.text) for block in tree.blocks)
    )
    features = Counter()
    for node_key, element, chars in zip(node_keys, tree.elements, totals):
        features[*node_key, True, hash_int64(str(list(element.children.items())))] = (
            chars
        )
    for block in tree.blocks:
        features[*node_keys[block.element], False, hash_int64(block.text)] += len(
            block.text
        )
    return features


def _with_steps(nodes: DataFrame) -> DataFrame:
    """Assign each node a 1-based scoring ``step`` and a partition (``part``) within its site.

    Starting from the deepest, levels within the same range of ``PART_NODES`` nodes share a step and
    a partition, so deep nesting does not need one job per level. Any other level gets its own step
    and as many partitions as its width requires.
    """
    deepest_first = Window.partitionBy("level.site").orderBy(desc("level.depth"))
    width = col("width")
    running_total = F.sum("width").over(deepest_first)
    span = array(
        floor((running_total - width) / PART_NODES),
        floor((running_total - 1) / PART_NODES),
    )
    nodes = nodes.withColumn("level", struct("site", "depth"))
    levels = (
        nodes.groupBy("level").agg(count("*").alias("width")).withColumn("span", span)
    )
    step = dense_rank().over(Window.partitionBy("level.site").orderBy("span"))
    nodes_with_step = join_salted(
        nodes, levels.withColumn("step", step), "level", spread_by="path"
    )
    partition_id = pmod("path", ceil(width / PART_NODES))
    return nodes_with_step.withColumn("part", partition_id).drop(
        "level", "width", "span"
    )


def _score_nodes(nodes: DataFrame) -> DataFrame:
    """Score one step's nodes, given the previous step's template character counts in ``below``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = itertools.groupby(rows, itemgetter("site", "part"))
        scored_rows = (
            row for _, group in groups for row in _composite_importance(group)
        )
        return to_record_batches(scored_rows, IMPORTANCE_SCHEMA)

    partitioned = nodes.repartition("site", "part").sortWithinPartitions(
        "site", "part", desc("depth")
    )
    return materialize(
        partitioned.mapInArrow(score_partition, from_arrow_schema(IMPORTANCE_SCHEMA))
    )


def _composite_importance(nodes: Iterable[dict]) -> Iterator[tuple]:
    """Yield an ``IMPORTANCE_SCHEMA`` row per node. Nodes must be from one site, deepest first.

    Entropies use the node's page count as the log base. Text found on every page has entropy 1 and
    zero importance, whereas higher style entropy makes a node more important. A uniform layout does
    not lower the score of varied text. Children are weighted by text length, and those too rare to
    be in the tree count as fully informative.
    """
    template_chars_by_parent = Counter()
    for node in nodes:
        log_pages = math.log(node["pages"])
        branch_score = 1.0
        leaf_score = 1.0
        repeated_chars = node["text_repetition"] / log_pages
        child_template_chars = template_chars_by_parent.pop(node["path"], 0) + (
            node["below"] or 0
        )
        if node["own_chars"]:
            leaf_score = 1 - repeated_chars / node["own_chars"]
        if node["branch_chars"]:
            style_score = 1 - node["style_repetition"] / (node["pages"] * log_pages)
            content_score = (
                1 - (repeated_chars + child_template_chars) / node["branch_chars"]
            )
            content_weight = ATTENUATION ** node["styles"]
            branch_score = max(
                (1 - content_weight) * style_score + content_weight * content_score,
                content_score,
            )
        template_chars = (1 - branch_score) * node["branch_chars"]
        template_chars_by_parent[node["parent"]] += template_chars
        yield node["site"], node["path"], node[
            "parent"
        ], branch_score, leaf_score, template_chars
