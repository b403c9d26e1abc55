"""Near-duplicate detection for embeddings using collision-counting LSH (based on Huang et al., 2015).

Unit vectors are sorted along many random one-dimensional projections. In each projection, a vector collides with those
inside a window centred on it. Near duplicates collide in almost every projection and unrelated vectors in about a
third, so cosine similarity is computed only for pairs with a high collision count.

A window covers a fixed fraction of all vectors, so counting over the full table would take quadratic time. Collisions
are instead counted within random-hyperplane LSH buckets (the ``cell`` column). Several hash tables (``cut``) are used,
and each pair is evaluated only in the first table where it shares a bucket. The number of tables and the minimum
collision count are both calibrated from the target recall.

Hashing cannot split a dense cluster (``crowd``) of near duplicates. However, vectors within half the threshold angle
of a common centre are all linked to each other, so a cluster too large for a tile is compared only with vectors
outside it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import to_list_array
from tillhouse.llm.components import connected_components
from tillhouse.llm.scratch import Store, bounded_sample, scratch_tables
from tillhouse.llm.vectors import (
    as_matrix,
    deduplicate_vectors_by_id,
    rowwise_dot,
    normalize_rows,
    most_common_dimension,
)
from tillhouse.operators.rows import aggregate_by, with_sql
from tillhouse.session import materialize

# Window half-width, in standard deviations of the projected distance of a pair exactly at the threshold.
_WINDOW_DEVIATIONS = 2.0
_PAIR_BATCH_SIZE = 2**14
_CLUSTER_SAMPLE_ROWS = 2048
_NO_CLUSTER = -1
_LINKS_SCHEMA = "id long, links long, root long"


@dataclass(frozen=True)
class Projections:
    """Random projections: ``cutting`` holds each hash table's hyperplanes, ``counting`` is used to count collisions."""

    cutting: np.ndarray
    counting: np.ndarray
    half_window: float
    least_collisions: int

    @classmethod
    def calibrated(
        cls,
        length: int,
        cells: float,
        threshold: float,
        recall: float,
        lines: int,
        seed: int,
    ):
        """Build projections that find a pair at the threshold with probability ``recall``, higher for closer pairs."""
        max_miss_rate = (1 - recall) / 2
        bits_per_table = math.ceil(math.log2(max(cells, 1)))
        same_bucket_prob = (1 - math.acos(threshold) / math.pi) ** bits_per_table
        num_tables = (
            1
            if same_bucket_prob == 1
            else math.ceil(math.log(max_miss_rate) / math.log1p(-same_bucket_prob))
        )

        collision_prob = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = [
            math.comb(lines, n)
            * collision_prob**n
            * (1 - collision_prob) ** (lines - n)
            for n in range(lines + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(pmf), max_miss_rate, side="right")
        )

        rng = np.random.default_rng(seed)
        half_window = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold) + 1e-9
        hyperplanes = rng.normal(size=(num_tables, bits_per_table, length))
        directions = rng.normal(size=(lines, length))
        return cls(hyperplanes, directions, half_window, min_collisions)

    @property
    def length(self) -> int:
        return self.counting.shape[1]

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        sign_bits = np.einsum("vd,cld->vcl", unit_vectors, self.cutting) > 0
        return sign_bits @ (1 << np.arange(sign_bits.shape[2]))

    def collide_enough(self, queries: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the (query, other) pairs that reach the minimum collision count."""
        counts = np.zeros((len(queries), len(others)), np.uint8)
        rank_dtype = np.min_scalar_type(2 * len(others))
        for centres, values in zip(self.counting @ queries.T, self.counting @ others.T):
            order = np.argsort(values)
            start = np.searchsorted(values[order], centres - self.half_window).astype(
                rank_dtype
            )
            end = np.searchsorted(
                values[order], centres + self.half_window, side="right"
            ).astype(rank_dtype)
            # Unsigned subtraction wraps ranks before the window to large values, so one comparison checks both bounds.
            counts += (
                np.argsort(order).astype(rank_dtype) - start[:, None]
                < (end - start)[:, None]
            )
        return counts >= self.least_collisions


def link_near_duplicate_vectors(
    rows: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    lines: int = 32,
    tile_rows: int = 2048,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per id with ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` (whether
    the id equals ``component_id``).

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. A pair exactly
    at the threshold is found with probability ``recall``, and identical vectors are always found. Regardless of bucket
    skew, a task compares about ``tile_rows`` vectors with as many others, and emits counts rather than pairs.

    A vector has no links if it is null or zero, contains a null or non-finite value, or does not have the most common
    dimension. Rows with a null id are dropped, and duplicate ids keep the valid vector that sorts last. Other columns
    are ignored. Empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < lines < 256):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1) and lines in 1 to 255"
        )
    with scratch_tables() as store:
        vectors = store(deduplicate_vectors_by_id(rows, id_column, vector_column))
        dimension, count = most_common_dimension(vectors)
        projections = Projections.calibrated(
            dimension, 2 * count / tile_rows, threshold, recall, lines, seed
        )

        valid_vectors = vectors.filter(F.size("vector") == dimension)
        sample = as_matrix(
            bounded_sample(valid_vectors, "id", _CLUSTER_SAMPLE_ROWS, count).toArrow()[
                "vector"
            ],
            dimension,
        )
        cluster_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
        centres = _find_dense_cluster_centres(
            sample,
            cluster_threshold,
            least_members=max(8, len(sample) * tile_rows // max(count, 1)),
        )

        @F.arrow_udf("struct<cells array<long>, crowd long>")
        def assign_buckets_and_cluster(batch: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(as_matrix(batch, dimension))
            buckets = projections.cells(unit_vectors)
            cluster_ids = np.full(len(unit_vectors), _NO_CLUSTER)
            for cluster_id, centre in enumerate(centres):
                cluster_ids[
                    (cluster_ids == _NO_CLUSTER)
                    & (unit_vectors @ centre >= cluster_threshold)
                ] = cluster_id
            bucket_lists = to_list_array(
                buckets.ravel(), np.full(len(buckets), buckets.shape[1])
            )
            return pa.StructArray.from_arrays(
                [bucket_lists, cluster_ids], ["cells", "crowd"]
            )

        deduplicated = aggregate_by(
            valid_vectors, ["vector"], id="MIN(id)", copies="COUNT(*)"
        )
        originals = store(
            deduplicated.withColumn(
                "place", assign_buckets_and_cluster("vector")
            ).select(*deduplicated.columns, "place.*")
        )
        tiles = _tiles(originals, tile_rows, store).groupBy(
            "cut", "cell", "low_part", "high_part"
        )
        tile_links = tiles.applyInArrow(
            lambda tile: _link_tile(tile, projections, threshold), _LINKS_SCHEMA
        )
        all_links = store(tile_links.union(_link_within_clusters(originals)))

        link_counts = aggregate_by(all_links, ["id"], links="SUM(links)")
        components = connected_components(
            all_links.select("id", "root").distinct(), store
        )
        annotated = (
            originals.join(link_counts, "id", "left")
            .join(components, "id", "left")
            .withColumnRenamed("id", "original")
        )
        result = vectors.join(annotated, "vector", "left").selectExpr(
            "id",
            "COALESCE(links, 0) + COALESCE(copies - 1, 0) AS n_links",
            "COALESCE(component_id, original, id) AS component_id",
        )
        return materialize(
            with_sql(result, kept="id = component_id").withColumnRenamed(
                "id", id_column
            )
        )


def _find_dense_cluster_centres(
    sample: np.ndarray, min_cosine: float, least_members: int
) -> list[np.ndarray]:
    """Find centres of clusters of at least ``least_members`` vectors within ``min_cosine`` of a seed, largest first."""
    if len(sample) < least_members:
        return []
    unit_vectors, centres = normalize_rows(sample), []
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= least_members:
        centres.append(
            normalize_rows(unit_vectors[members].mean(axis=0, keepdims=True))[0]
        )
        adjacency[members] = adjacency[:, members] = False
    return centres


def _link_within_clusters(originals: DataFrame) -> DataFrame:
    """Count each vector's links within its dense cluster.

    The cluster statistics are safe to broadcast because there are fewer clusters than sampled rows.
    """
    members = originals.filter(F.col("crowd") != _NO_CLUSTER)
    cluster_stats = F.broadcast(
        aggregate_by(members, ["crowd"], size="SUM(copies)", root="MIN(id)")
    )
    return members.join(cluster_stats, "crowd").selectExpr(
        "id", "size - copies AS links", "root"
    )


def _tiles(originals: DataFrame, tile_rows: int, store: Store) -> DataFrame:
    """Replicate each vector to every tile it belongs to.

    Oversized buckets are hash-partitioned, with separate partitions for each dense cluster. Every pair of partitions
    forms a tile unless both belong to the same cluster.
    """
    exploded = originals.selectExpr("*", "POSEXPLODE(cells) AS (cut, cell)")
    group_keys = ["cut", "cell", "crowd"]
    layout = with_sql(
        aggregate_by(exploded, group_keys, parts=f"CEIL(COUNT(*) / {tile_rows})"),
        first_part="SUM(parts) OVER (PARTITION BY cut, cell ORDER BY crowd) - parts",
        cell_parts="SUM(parts) OVER (PARTITION BY cut, cell)",
    )
    with_layout = exploded.join(
        store(layout.filter("cell_parts > 1")), group_keys, "left"
    )
    partitioned = with_sql(
        with_layout.fillna({"parts": 1, "first_part": 0, "cell_parts": 1}),
        part="first_part + PMOD(XXHASH64(id), parts)",
        skipped=f"IF(crowd = {_NO_CLUSTER}, 0, parts)",
    )
    replicated = with_sql(
        partitioned.filter("cell_parts > skipped"),
        turn="EXPLODE(SEQUENCE(0, cell_parts - skipped - 1))",
    )
    other_part = "IF(turn < first_part, turn, turn + skipped)"
    return replicated.selectExpr(
        *(
            "cut",
            "cell",
            f"LEAST(part, {other_part}) AS low_part",
            f"GREATEST(part, {other_part}) AS high_part",
        ),
        *("part", "id", "copies", "vector", "SLICE(cells, 1, cut) AS earlier_cells"),
    )


def _link_tile(tile: pa.Table, projections: Projections, threshold: float) -> pa.Table:
    """Return each linked vector's link count, weighted by duplicates, and the smallest connected id in the tile."""
    tile = tile.sort_by("id")
    ids, copies, parts = (tile[name].to_numpy() for name in ("id", "copies", "part"))
    left, right = (
        np.flatnonzero(parts == tile[name][0].as_py())
        for name in ("low_part", "high_part")
    )
    matrix = as_matrix(tile["vector"], projections.length)
    unit_vectors = normalize_rows(matrix)

    candidates = projections.collide_enough(unit_vectors[left], unit_vectors[right])
    if tile["low_part"][0] == tile["high_part"][0]:
        candidates = np.triu(candidates, 1)
    for earlier_buckets in np.stack(tile["earlier_cells"].to_numpy(), axis=1):
        candidates &= earlier_buckets[left, None] != earlier_buckets[right]
    src, dst = np.nonzero(candidates)
    src, dst = _verify_candidate_pairs(matrix, left[src], right[dst], threshold)

    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    result = pa.table(
        {
            "id": ids,
            "links": link_counts.astype(np.int64),
            "root": ids[_find_component_roots(len(ids), src, dst)],
        }
    )
    return result.filter(link_counts > 0)


def _verify_candidate_pairs(
    matrix: np.ndarray, src: np.ndarray, dst: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    # Scaling by a power of two preserves cosines exactly and keeps squared values from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    squared_norms = rowwise_dot(matrix, matrix)
    is_match = np.zeros(len(src), bool)
    for start in range(0, len(src), _PAIR_BATCH_SIZE):
        a = src[start : start + _PAIR_BATCH_SIZE]
        b = dst[start : start + _PAIR_BATCH_SIZE]
        cosines = rowwise_dot(matrix[a], matrix[b]) / np.sqrt(
            squared_norms[a] * squared_norms[b]
        )
        is_match[start : start + len(a)] = cosines >= threshold
    return src[is_match], dst[is_match]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
