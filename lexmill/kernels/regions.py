"""K-d tree partitioning of a vector space, and nearest-neighbor search."""

from typing import NamedTuple

import numpy as np

# A pair of arrays for each level of a complete k-d tree, with one entry per node.
Levels = list[tuple[np.ndarray, np.ndarray]]

# Cosine similarities that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9
TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS


class Regions(NamedTuple):
    """The leaves of a k-d tree, with the bounding box of every node."""

    splits: Levels
    boxes: Levels

    @classmethod
    def in_box(cls, splits: Levels, low: np.ndarray, high: np.ndarray) -> "Regions":
        """Partition the bounding box from ``low`` to ``high`` into regions using ``splits``."""
        boxes = [(low[None], high[None])]
        for axes, thresholds in splits:
            lows, highs = (np.repeat(corners, 2, axis=0) for corners in boxes[-1])
            left = 2 * np.arange(len(axes))
            highs[left, axes] = lows[left + 1, axes] = thresholds
            boxes.append((lows, highs))
        return cls(splits, boxes)

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return point and region indices for every region that overlaps a point's radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        for level, (lows, highs) in enumerate(self.boxes):
            if level:
                rows = np.repeat(rows, 2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            deltas = points[rows] - np.clip(points[rows], lows[nodes], highs[nodes])
            in_radius = np.einsum("ij,ij->i", deltas, deltas) <= squared_radii[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
        return rows, nodes


def median_splits(sample: np.ndarray, depth: int) -> Levels:
    """Return each node's axis and threshold, splitting at the median of its highest-variance axis.

    Equal values stay on the same side, and the threshold exceeds the minimum value where possible.
    """
    splits, groups = [], [sample]
    for _ in range(depth):
        axes, thresholds, child_groups = [], [], []
        for points in groups:
            axes.append(points.var(axis=0).argmax())
            points = points[points[:, axes[-1]].argsort(kind="stable")]
            values = points[:, axes[-1]]
            median_index = max(
                len(values) // 2, np.searchsorted(values, values[0], "right")
            )
            thresholds.append(values[min(median_index, len(values) - 1)])
            split_index = np.searchsorted(values, thresholds[-1])
            child_groups += [points[: split_index or 1], points[split_index:]]
        splits.append((np.array(axes), np.array(thresholds)))
        groups = child_groups
    return splits


def assign_regions(points: np.ndarray, splits: Levels) -> np.ndarray:
    """Return the index of the region that contains each point."""
    nodes = np.zeros(len(points), dtype=np.int64)
    rows = np.arange(len(points))
    for axes, thresholds in splits:
        nodes = 2 * nodes + (points[rows, axes[nodes]] >= thresholds[nodes])
    return nodes


def build_bounding_boxes(lows: np.ndarray, highs: np.ndarray) -> Levels:
    """Build every node's bounding box from the leaf boxes, and return the levels root first."""
    boxes = [(lows, highs)]
    while len(lows) > 1:
        lows = np.minimum(lows[::2], lows[1::2])
        highs = np.maximum(highs[::2], highs[1::2])
        boxes.insert(0, (lows, highs))
    return boxes


def find_top_k_matches(
    queries: np.ndarray, targets: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top ``k`` targets whose cosine similarity meets the query's threshold.

    Expects unit vectors. Returns the query index, target index and similarity of each match,
    sorted by query and then by descending similarity. Ties go to the lower target index.
    """
    cosines = queries @ targets.T
    # Most queries have no match outside their own region, so prune those in a single pass.
    candidates = np.flatnonzero(
        cosines.max(axis=1, initial=-np.inf) >= thresholds - TIE_MARGIN
    )
    cosines = cosines[candidates]
    thresholds = thresholds[candidates]
    if len(targets) > k:
        thresholds = np.maximum(thresholds, np.partition(cosines, -k, axis=1)[:, -k])
    rows, columns = np.divmod(
        np.flatnonzero(cosines >= thresholds[:, None] - TIE_MARGIN), len(targets)
    )
    columns = columns[
        np.lexsort((columns, -cosines[rows, columns].round(TIE_DECIMALS), rows))
    ]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return (
        candidates[rows[in_top_k]],
        columns[in_top_k],
        cosines[rows, columns][in_top_k],
    )
