"""Nearest-neighbour search by cosine similarity, without an all-pairs comparison.

Unit vectors are partitioned into regions. Each query vector first searches its home region, which
gives a lower bound (``floor``) on the similarity of its k-th neighbour. It then searches only the
regions that could contain a closer neighbour.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmill.functions.vectors import aggregate_elementwise, norm
from lexmill.kernels.arrays import as_matrix, flatten, unflatten
from lexmill.kernels.regions import (
    TIE_DECIMALS,
    TIE_MARGIN,
    Regions,
    find_top_k_matches,
    median_splits,
    build_bounding_boxes,
    assign_regions,
)
from lexmill.plans.groups import top_per_group
from lexmill.plans.joins import join_lookup
from lexmill.plans.partitioning import task_count
from lexmill.plans.projections import with_column_no_pushdown
from lexmill.plans.workspace import materialize

# Sample size for the top-level regions. The cap also limits the region count and broadcast size.
SAMPLE_POINTS_PER_REGION = 32
MAX_SAMPLE_VALUES = 2**24
# Cells larger than this multiple of the region size are split into at most MAX_SUBREGIONS.
OVERSIZED_CELL_FACTOR = 4
MAX_SUBREGIONS = 256
VISITORS_PER_GROUP = 8_192
QUERY_BATCH_SIZE = 256
ROUTING_BATCH_SIZE = 2_048
NO_CELL = -1

# Maps regions and a batch of points to parallel arrays of row indices and destination regions.
Route = Callable[[Regions, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id`` and L2-normalized ``features``, dropping zero vectors."""
    nonzero = with_column_no_pushdown(vectors, "length", norm("features")).where(
        "length > 0"
    )
    return nonzero.selectExpr(
        "id", "transform(features, value -> value / length) AS features"
    )


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    tolerance: float = 0.0,
    region_size: int = 2_048,
    radius_factor: float = 1.0,
) -> DataFrame:
    """Find the ``k`` nearest neighbours per ``id``: ``place``, ``neighbour`` and exact ``cosine``.

    The search is exact by default. ``tolerance`` prunes regions that could improve the k-th
    neighbour's similarity by at most that amount, which also bounds the error of each result. A
    ``radius_factor`` below 1 scales down the search radius. This lowers recall slightly, but keeps
    the number of regions searched per query small regardless of the total number of regions.
    """
    points = materialize(unit_vectors(vectors))
    points = points.withColumns({"home": lit(NO_CELL).cast("long"), "floor": lit(-2.0)})
    # Only the first k + 1 duplicates of a vector can appear in the results, so drop the rest.
    targets = top_per_group(points, ["features"], ["id"], k + 1).drop("place")
    index = _RegionIndex(materialize(targets), region_size)
    home_matches = materialize(
        index.search(index.send(points, _route_to_home_region), k + 1)
    )
    rerouted = index.send(
        home_matches.drop("matches"),
        partial(_route_to_candidate_regions, tolerance, radius_factor),
    )
    candidates = home_matches.union(index.search(rerouted, k + 1))
    candidates = candidates.select("id", inline("matches")).where("id != neighbour")
    order_by = [F.round("cosine", TIE_DECIMALS).desc(), "neighbour"]
    top_k = top_per_group(candidates, ["id"], order_by, k)
    return top_k.select("id", "place", "neighbour", "cosine")


class _RegionIndex:
    """Spatial index that partitions target vectors into cells of bounded size.

    The top-level region tree is broadcast. Each additional tier is a table that splits the cells
    that are still oversized, so the index depth grows with the data. Points are routed to a
    ``cell`` in ``members`` arrays, which are much cheaper to shuffle than individual rows.
    """

    def __init__(self, targets: DataFrame, region_size: int):
        size, width = targets.agg(count("*"), F.max(F.size("features"))).first()
        self.width = width or 1
        self.region_size = region_size
        self.tiers = []
        regions, sizes = _build_regions(targets, size, self.width, region_size)
        self.cells = 2 ** len(regions.splits)
        self.shared = targets.sparkSession.sparkContext.broadcast(tuple(regions))
        self.targets = self.send(targets, _route_to_home_region)
        if sizes.max(initial=0) > OVERSIZED_CELL_FACTOR * region_size:
            self._deepen()

    def send(self, points: DataFrame, route: Route) -> DataFrame:
        """Route points through all tiers to the cells selected by ``route``."""
        broadcast_regions = self.shared

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _route_points(
                    pa.table(batch), Regions(*broadcast_regions.value), 0, route
                )

        template = points.selectExpr("0L AS cell", "array(struct(*)) AS members")
        routed = points.mapInArrow(route_batches, template.schema.toNullable())
        for tier in self.tiers:
            routed = self._descend(routed, tier, route)
        return routed

    def search(self, routed: DataFrame, k: int) -> DataFrame:
        """Find each query's top ``k`` ``matches`` per cell, dropping queries with none.

        When ``k`` matches are found, ``floor`` is raised to the similarity of the last one.
        """
        template = routed.selectExpr("inline(members)").selectExpr(
            "*", "array(struct(id AS neighbour, floor AS cosine)) AS matches"
        )
        width = self.width

        def search_cell(
            cell: int, queries: pa.Table, cell_rows: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            target_points = _unpack_points(cell_rows["hosts"]).sort_by("id")
            target_ids = target_points["id"].combine_chunks()
            targets = as_matrix(target_points["features"], width)
            for batch in _unpack_points(queries["members"]).to_batches(
                QUERY_BATCH_SIZE
            ):
                home = (
                    batch.schema.get_field_index("home"),
                    "home",
                    pa.repeat(cell, len(batch)),
                )
                yield _with_matches(batch.set_column(*home), target_ids, targets, k)

        cell_targets = self.targets.withColumnRenamed("members", "hosts")
        return self._meet(
            routed, cell_targets, search_cell, template.schema.toNullable()
        )

    def _deepen(self) -> None:
        """Add tiers until no cell is oversized or the largest cell stops shrinking."""
        prev_max_size = math.inf
        while True:
            self.targets = materialize(self.targets)
            tier = materialize(self._crowded_cells())
            num_oversized, max_size = tier.agg(count("*"), F.max("size")).first()
            if not num_oversized or max_size >= prev_max_size:
                return
            self.tiers.append(tier)
            self.targets, prev_max_size = (
                self._descend(self.targets, tier, _route_to_home_region),
                max_size,
            )
            self.cells += num_oversized * MAX_SUBREGIONS

    def _crowded_cells(self) -> DataFrame:
        """Return the size, bounding box and a bounded sample of each oversized cell."""
        sizes = self.targets.groupBy("cell").agg(F.sum(F.size("members")).alias("size"))
        oversized = sizes.where(col("size") > OVERSIZED_CELL_FACTOR * self.region_size)
        members = join_lookup(self.targets, oversized, "cell", size=32 * self.cells)
        num_regions = least(col("size") / self.region_size, lit(MAX_SUBREGIONS))
        in_sample = (
            pmod(xxhash64("id", "cell"), "size")
            < num_regions * SAMPLE_POINTS_PER_REGION
        )
        return (
            members.select("cell", "size", inline("members"))
            .groupBy("cell", "size")
            .agg(
                aggregate_elementwise("min", "features", self.width).alias("low"),
                aggregate_elementwise("max", "features", self.width).alias("high"),
                collect_list(when(in_sample, col("features"))).alias("sample"),
            )
        )

    def _descend(self, routed: DataFrame, tier: DataFrame, route: Route) -> DataFrame:
        """Route points in the tier's cells to child cells, passing other points through."""
        region_size = self.region_size

        def split_cell(
            cell: int, points: pa.Table, cell_rows: pa.Table
        ) -> Iterable[pa.RecordBatch]:
            if not len(cell_rows):
                return points.select(["cell", "members"]).to_batches()
            (stats,) = cell_rows.to_pylist()
            depth = min(stats["size"] // region_size, MAX_SUBREGIONS - 1).bit_length()
            splits = median_splits(np.array(stats["sample"] or [stats["low"]]), depth)
            regions = Regions.in_box(
                splits, np.array(stats["low"]), np.array(stats["high"])
            )
            # Child cell IDs start at a hash of the parent ID, which works at any depth.
            first_cell = int.from_bytes(hashlib.sha256(b"%d" % cell).digest()[:8]) >> 2
            return _route_points(
                _unpack_points(points["members"]), regions, first_cell, route
            )

        return self._meet(routed, tier, split_cell, routed.schema)

    def _meet(
        self,
        routed: DataFrame,
        cell_data: DataFrame,
        func: Callable,
        schema: StructType,
    ) -> DataFrame:
        """Cogroup by cell and call ``func`` with the cell ID, its points and ``cell_data`` rows.

        Skewed cells are salted and their ``cell_data`` rows replicated to bound each group's size.
        """
        routed = materialize(routed)
        size = 32 * self.cells
        num_groups = ceil(F.sum(F.size("members")) / VISITORS_PER_GROUP).alias("groups")
        salt_counts = routed.groupBy("cell").agg(num_groups)
        num_tasks = task_count(routed)
        salted = join_lookup(routed, salt_counts, "cell", size=size).selectExpr(
            "members", "cell", "pmod(xxhash64(members[0].id, cell), groups) AS group"
        )
        replicated = join_lookup(
            cell_data, salt_counts, "cell", size=size
        ).withColumnRenamed("cell", "host")
        replicated = replicated.selectExpr(
            "*", "explode(sequence(0L, groups - 1)) AS copy"
        )

        def process_group(
            key: tuple, points: pa.Table, cell_rows: pa.Table
        ) -> pa.Table:
            batches = func(key[0].as_py(), points, cell_rows)
            arrow_schema = to_arrow_schema(schema)
            return pa.Table.from_batches(
                (batch.cast(arrow_schema) for batch in batches), arrow_schema
            )

        return (
            salted.repartition(num_tasks, "cell", "group")
            .groupBy("cell", "group")
            .cogroup(
                replicated.repartition(num_tasks, "host", "copy").groupBy(
                    "host", "copy"
                )
            )
            .applyInArrow(process_group, schema)
        )


def _build_regions(
    targets: DataFrame, size: int, width: int, region_size: int
) -> tuple[Regions, np.ndarray]:
    """Choose splits from a sample, then compute each region's bounds and size over all targets."""
    num_regions = min(
        size // region_size, MAX_SAMPLE_VALUES // width // SAMPLE_POINTS_PER_REGION
    )
    fraction = min(num_regions * SAMPLE_POINTS_PER_REGION / max(size, 1), 1.0)
    sample = as_matrix(
        targets.sample(fraction, seed=0).select("features").toArrow()[0], width
    )
    depth = min(num_regions, len(sample) // 2).bit_length()
    splits = median_splits(sample, depth)

    @arrow_udf("long")
    def assign_region(features: pa.Array) -> pa.Array:
        return pa.array(assign_regions(as_matrix(features, width), splits))

    bounds = [
        aggregate_elementwise(agg_name, "features", width)
        for agg_name in ("min", "max")
    ]
    region_stats = (
        targets.groupBy(assign_region("features")).agg(count("*"), *bounds).toArrow()
    )
    region_ids, sizes, low, high = region_stats.columns
    lows, highs = (
        np.full((2**depth, width), fill_value) for fill_value in (np.inf, -np.inf)
    )
    lows[region_ids], highs[region_ids] = as_matrix(low, width), as_matrix(high, width)
    return Regions(splits, build_bounding_boxes(lows, highs)), sizes.to_numpy()


def _route_to_home_region(
    regions: Regions, points: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    features = flatten(points["features"]).reshape(len(points), -1)
    return np.arange(len(points)), assign_regions(features, regions.splits)


def _route_to_candidate_regions(
    tolerance: float, radius_factor: float, regions: Regions, points: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Find regions in the search radius that could raise ``floor`` by more than ``tolerance``."""
    features = flatten(points["features"]).reshape(len(points), -1)
    # The squared distance between unit vectors with cosine similarity c is 2 - 2c.
    squared_radii = 2 - 2 * (points["floor"].to_numpy() + tolerance - TIE_MARGIN)
    return regions.within(features, radius_factor**2 * squared_radii)


def _route_points(
    points: pa.Table, regions: Regions, first_cell: int, route: Route
) -> Iterator[pa.RecordBatch]:
    """Group points by destination cell, skipping a point's home cell if already searched."""
    for batch in filter(len, points.to_batches(ROUTING_BATCH_SIZE)):
        rows, region_ids = route(regions, batch)
        not_home = first_cell + region_ids != batch["home"].to_numpy()[rows]
        rows = rows[not_home]
        destinations = first_cell + region_ids[not_home]
        cells, sizes = np.unique(destinations, return_counts=True)
        members = pa.StructArray.from_arrays(batch.columns, batch.column_names)
        sorted_members = members.take(rows[destinations.argsort(kind="stable")])
        yield pa.record_batch(
            {"cell": cells, "members": unflatten(sorted_members, sizes)}
        )


def _unpack_points(packed: pa.ChunkedArray) -> pa.Table:
    return pa.Table.from_struct_array(packed.combine_chunks().flatten())


def _with_matches(
    queries: pa.RecordBatch, target_ids: pa.Array, targets: np.ndarray, k: int
) -> pa.RecordBatch:
    thresholds = queries["floor"].to_numpy().copy()
    points = as_matrix(queries["features"], targets.shape[1])
    rows, columns, cosines = find_top_k_matches(points, targets, thresholds, k)
    num_matches = np.bincount(rows, minlength=len(queries))
    thresholds[num_matches == k] = cosines[num_matches.cumsum()[num_matches == k] - 1]
    matches = pa.StructArray.from_arrays(
        [target_ids.take(columns), cosines], ["neighbour", "cosine"]
    )
    updated = queries.drop_columns("floor").append_column("floor", pa.array(thresholds))
    return updated.append_column("matches", unflatten(matches, num_matches)).filter(
        num_matches > 0
    )
