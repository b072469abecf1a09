"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Identical texts are deduplicated first. Texts whose signatures match in a band share a bucket,
and each bucket is processed without enumerating all of its pairs:

1. Each text is verified against one leader, the most representative text in its buckets. This
   resolves a group of near duplicates of any size with one comparison per member.
2. A bucket that still contains multiple clusters is split into tiles of bounded size. Each tile
   screens cross-cluster pairs by their full signatures, and verifies the remaining candidates.

Bucket sizes are not capped, so the clusters match those from verifying all pairs in each bucket.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    sha2,
    shiftright,
    signum,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.llm.batches import (
    other_columns,
    to_record_batches,
    releasing_memory,
    iter_slices,
    text_or_empty,
    with_arrow_columns,
)
from lexmill.llm.components import connected_components
from lexmill.llm.prob_minhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from lexmill.llm.skew import join_salted, with_group_aggregates
from lexmill.plans.joins import materialize_for_join
from lexmill.plans.numbering import with_row_key
from lexmill.plans.partitioning import ensure_min_parallelism
from lexmill.plans.workspace import materialize

# Discard pairs whose estimated similarity is this many standard deviations below the threshold.
SCREEN_STD_DEVS = 5
ROUNDING_TOLERANCE = 1e-9

CANDIDATES_SCHEMA = pa.schema(
    {
        "task": pa.string(),
        "node": pa.int64(),
        "cluster": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
EDGES_SCHEMA = pa.schema({"node": pa.int64(), "partner": pa.int64()})


@dataclass(frozen=True)
class SimilaritySettings:
    """The similarity threshold and search parameters for near-duplicate detection.

    With the defaults, banding and screening have a combined false negative rate of about one in a
    million at the threshold, and lower above it. A task holds about ``2 * tile_size`` texts at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie above 0, and at most at 1")
        if min(self.shingle_words, self.bands, self.band_size, self.tile_size) < 1:
            raise ValueError(
                "shingle_words, bands, band_size and tile_size must be positive"
            )


def cluster_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    Two documents are linked if the probability Jaccard similarity of their lower-cased,
    count-weighted word shingles meets the threshold. Each connected component is a cluster. Its
    ``class_id`` is its minimum ``doc_id``, and exactly one row with that ID is marked ``kept``.

    Texts are not truncated. A row with a null ID or no words forms a singleton cluster. Rows with
    duplicate IDs are compared by text, like any other rows.
    """
    return _build_clusters(documents, settings).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks ``kept``, with all columns."""
    keep_flags = _build_clusters(documents, settings).groupBy("doc_id", "text_hash")
    keep_flags = keep_flags.agg(
        bool_and("kept").alias("all"), bool_or("kept").alias("one")
    )
    duplicate_keys = materialize_for_join(keep_flags.where(~col("all")).drop("all"))
    row_struct = struct(*other_columns(documents, [])).alias("row")
    keyed_docs = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), row_struct
    )
    retained_docs = keyed_docs.join(
        duplicate_keys, ["doc_id", "text_hash"], "left_anti"
    )
    # A join cannot distinguish rows with the same ID and text, so deduplicate them separately.
    exact_duplicates = keyed_docs.join(
        duplicate_keys.where("one"), ["doc_id", "text_hash"], "left_semi"
    )
    return retained_docs.union(
        exact_duplicates.dropDuplicates(["doc_id", "text_hash"])
    ).select("row.*")


def _build_clusters(documents: DataFrame, settings: SimilaritySettings) -> DataFrame:
    nodes = with_row_key(_compute_signatures(documents, settings), "node")
    canonical_node = F.min("node").alias("original")
    exact_duplicates = with_group_aggregates(
        nodes.select("node", "digest"),
        "digest",
        canonical_node,
        count("*").alias("copies"),
        spread_by="node",
        having=col("copies") > 1,
    )
    exact_duplicates = materialize(
        exact_duplicates.where("node != original").select("node", "original")
    )
    distinct_nodes = nodes.dropna(subset="digest").select("node", "signature")
    distinct_nodes = distinct_nodes.join(exact_duplicates, "node", "left_anti")

    members = materialize(_bucket_members(distinct_nodes, settings))
    texts = _fetch_texts(documents, nodes.join(members, "node", "left_semi"))
    leader_edges = materialize(
        _verify_candidates(
            _generate_leader_candidates(members, settings), texts, settings
        )
    )
    tile_edges = _verify_candidates(
        _generate_tile_candidates(members, leader_edges, nodes, settings),
        texts,
        settings,
    )
    components = connected_components(
        exact_duplicates.union(leader_edges).union(tile_edges)
    )

    labelled = nodes.select("node", "doc_id", "text_hash").join(
        components, "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    representative = F.min(struct("doc_id", "text_hash", "node")).alias("first")
    cluster_size = count("*").alias("class_size")
    return with_group_aggregates(
        labelled, "component", representative, cluster_size, spread_by="node"
    ).withColumns(
        {"class_id": col("first.doc_id"), "kept": col("node") == col("first.node")}
    )


def _compute_signatures(
    documents: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return each row's ID, hashes and signature. Ineligible rows have a null ``digest``."""

    def compute_batch_signatures(texts: pa.Array) -> list[list[bytes]]:
        bags = build_shingle_bags(texts, settings.shingle_words)
        return [
            [
                signature.tobytes()
                for signature in compute_signatures(
                    bags, settings.bands * settings.band_size
                )
            ]
        ]

    is_eligible = col("doc_id").isNotNull() & col("text").rlike(r"\S")
    texts = ensure_min_parallelism(documents.select("doc_id", "text"))
    return with_arrow_columns(
        texts, compute_batch_signatures, "signature binary", text_or_empty("text")
    ).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        when(is_eligible, unhex(sha2("text", 256))).alias("digest"),
        "signature",
    )


def _bucket_members(signatures: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``node``, ``band``, ``bucket`` and bucket ``size`` for non-singleton LSH buckets."""
    band_bytes = 2 * settings.band_size
    bands = signatures.withColumn(
        "band", explode(sequence(lit(0), lit(settings.bands - 1)))
    )
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    # Encode the band as the bucket ID modulo the band count, so different bands never collide.
    band_hash = shiftright(xxhash64(band_values), settings.bands.bit_length())
    bands = bands.select(
        "node", "band", (band_hash * settings.bands + col("band")).alias("bucket")
    )
    bucket_size = count("*").alias("size")
    return with_group_aggregates(
        bands, "bucket", bucket_size, spread_by="node", having=col("size") > 1
    )


def _fetch_texts(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``text`` for the given nodes, using one extra scan of the documents."""
    node_keys = materialize_for_join(nodes.select("doc_id", "text_hash", "node"))
    texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    matched = texts.join(node_keys, ["doc_id", "text_hash"])
    return materialize(matched.select("node", text_or_empty("text").alias("text")))


def _generate_leader_candidates(
    members: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Pair each text with its most frequent bucket leader, salting large groups across tasks."""
    scored_members = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    bucket_leader = F.max(struct("company", "node")).alias("best")
    assignments = with_group_aggregates(
        scored_members, "bucket", bucket_leader, spread_by="node"
    )
    assignments = assignments.groupBy("node").agg(
        mode("best", deterministic=True).alias("best")
    )
    # Every follower shares a bucket with its leader, so the sum of the leader's bucket sizes
    # ("company") is an upper bound on the follower count.
    salt = pmod(xxhash64("node"), ceil(col("best.company") / settings.tile_size))
    task_key = concat_ws(":", "best.node", salt).alias("task")
    pairs = assignments.where("node != best.node").select(
        task_key, "node", col("best.node").alias("leader")
    )
    followers = pairs.select("task", "node", "node", array("leader"))
    leaders = pairs.select("task", "leader").distinct().select("*", "leader", array())
    return followers.toDF(*CANDIDATES_SCHEMA.names).union(
        leaders.toDF(*CANDIDATES_SCHEMA.names)
    )


def _generate_tile_candidates(
    members: DataFrame,
    leader_edges: DataFrame,
    signatures: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Generate candidate pairs of texts that are still in different clusters after the leader pass."""
    clustered = members.join(leader_edges, "node", "left")
    clustered = clustered.select(
        "node", "band", "bucket", coalesce("partner", "node").alias("cluster")
    )
    cluster_sizes = clustered.groupBy("bucket", "cluster").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "cluster"))["cluster"].alias("main"),
        ceil(F.max("count") / settings.tile_size).alias("main_parts"),
        ceil((F.sum("count") - F.max("count")) / settings.tile_size).alias(
            "other_parts"
        ),
    )
    tile_rows = join_salted(
        clustered, bucket_stats.where("other_parts > 0"), "bucket", spread_by="node"
    )
    tile_rows = tile_rows.join(signatures.select("node", "signature"), "node")

    # The largest cluster's parts are numbered last and are never compared with each other.
    in_main = expr("cluster = main")
    other_parts = col("other_parts")
    node_hash = xxhash64("node")
    part = when(in_main, other_parts + pmod(node_hash, "main_parts")).otherwise(
        pmod(node_hash, other_parts)
    )
    num_tiles = when(in_main, other_parts).otherwise(other_parts + col("main_parts"))
    tile_rows = tile_rows.withColumn("part", part)
    tile_rows = tile_rows.withColumn(
        "against", explode(sequence(lit(0), num_tiles - 1))
    )
    task_key = concat_ws(
        ":", "bucket", least("part", "against"), greatest("part", "against")
    )
    side = signum(col("part") - col("against")).alias("side")
    tiles = tile_rows.select(
        task_key.alias("task"), "node", "cluster", "band", side, "signature"
    )
    return _apply_per_task(
        tiles,
        _batch_to_tuples,
        lambda tile: _screen_tile_pairs(tile, settings),
        CANDIDATES_SCHEMA,
    )


def _screen_tile_pairs(
    tile: list[tuple], settings: SimilaritySettings
) -> Iterator[tuple]:
    """Screen a tile's pairs by signature, emitting each only for its first matching band."""
    tasks, nodes, clusters, bands, sides, signature_bytes = zip(*tile)
    nodes, clusters, sides = np.array(nodes), np.array(clusters), np.array(sides)
    signatures = np.frombuffer(b"".join(signature_bytes), np.uint16).reshape(
        len(tile), -1
    )
    num_hashes = signatures.shape[1]
    threshold = settings.threshold
    min_matches = num_hashes * threshold - SCREEN_STD_DEVS * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )
    partners = {}
    for row in np.flatnonzero(sides <= 0):
        pair_mask = sides > 0 if sides[row] else nodes > nodes[row]
        candidates = np.flatnonzero(pair_mask & (clusters != clusters[row]))
        hash_matches = signatures[candidates] == signatures[row]
        passes_screen = np.count_nonzero(hash_matches, axis=1) >= min_matches
        if passes_screen.any():
            band_matches = (
                hash_matches[passes_screen]
                .reshape(-1, settings.bands, settings.band_size)
                .all(axis=2)
            )
            for candidate in candidates[passes_screen][
                band_matches.argmax(axis=1) == bands[row]
            ]:
                partners.setdefault(row, []).append(nodes[candidate])
                partners.setdefault(candidate, [])
    return (
        (tasks[row], nodes[row], clusters[row], partner_nodes)
        for row, partner_nodes in partners.items()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return enough verified edges to connect all candidate pairs that meet the threshold."""

    def unpack_with_bags(batch: pa.RecordBatch) -> Iterator[tuple]:
        for batch_slice in iter_slices(batch["text"]):
            bags = build_shingle_bags(
                batch["text"][batch_slice], settings.shingle_words
            )
            for row, bag in zip(
                _batch_to_tuples(batch.select(CANDIDATES_SCHEMA.names)[batch_slice]),
                bags,
            ):
                yield *row, bag

    def find_spanning_edges(task_rows: list[tuple]) -> Iterator[tuple[int, int]]:
        _, nodes, clusters, partners, bags = zip(*task_rows)
        clusters = np.array(clusters)
        row_by_node = {node: row for row, node in enumerate(nodes)}
        for row in row_by_node.values():
            for partner_row in map(row_by_node.get, partners[row]):
                if clusters[row] == clusters[partner_row]:
                    continue
                if (
                    probability_jaccard(bags[row], bags[partner_row])
                    >= settings.threshold - ROUNDING_TOLERANCE
                ):
                    clusters[clusters == clusters[row]] = clusters[partner_row]
                    yield nodes[row], nodes[partner_row]

    candidates_with_text = candidates.join(texts.dropDuplicates(["node"]), "node")
    return _apply_per_task(
        candidates_with_text, unpack_with_bags, find_spanning_edges, EDGES_SCHEMA
    )


def _apply_per_task(
    df: DataFrame,
    unpack_batch: Callable[[pa.RecordBatch], Iterable[tuple]],
    process_task: Callable[[list[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``process_task`` to the rows of each ``task`` group.

    Groups are processed per partition, as most are too small to justify a call from the JVM.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = itertools.chain.from_iterable(map(unpack_batch, batches))
        tasks = itertools.groupby(input_rows, itemgetter(0))
        output_rows = (
            row for _, task_rows in tasks for row in process_task(list(task_rows))
        )
        with releasing_memory():
            yield from to_record_batches(output_rows, schema)

    partitioned = df.repartition("task").sortWithinPartitions("task")
    return partitioned.mapInArrow(process_partition, from_arrow_schema(schema))


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*batch.to_pydict().values())
