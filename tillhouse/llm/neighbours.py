"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The splitting hyperplanes are fitted on a sample and shipped to every task. Each vector is indexed under one leaf per
tree, and each query selects its best leaves from a priority queue shared across trees. Both sides are shuffled to those
leaves, candidates are reranked by exact score, and the partial results are merged into a top-k per query.

The number of leaves to search depends on the data: a few for clustered vectors, but a large part of the forest for
uniformly distributed ones. It is therefore calibrated on sampled queries against brute-force ground truth.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blocks import to_list_array, iter_value_runs
from tillhouse.llm.forest import Forest
from tillhouse.llm.scratch import Store, bounded_sample, scratch_tables
from tillhouse.llm.vectors import (
    as_matrix,
    deduplicate_vectors_by_id,
    most_common_dimension,
)
from tillhouse.operators.rows import aggregate_by
from tillhouse.session import materialize, shuffle_partitions

_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_SCORE_BATCH_SIZE = 2**19


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 12,
    leaf_rows: int = 32,
    sample_rows: int = 32_768,
    probe_queries: int = 128,
    tile_rows: int = 16_384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, as ``query_id``, ``rank``, id and ``score``.

    Scores are exact, in double precision, and ties are broken by ascending id. A row with the same id as the query is
    excluded. Each query returns ``k`` rows as long as that many other rows exist.

    Every distinct vector is indexed. Duplicates are limited to their ``k + 1`` smallest ids, since no other id can win
    a tie. Hyperplanes are fitted on at most ``sample_rows`` vectors, with at least ``leaf_rows`` per leaf; a larger
    sample gives deeper trees and a cheaper search. The number of leaves searched is calibrated to reach the target
    ``recall`` on at most ``probe_queries`` queries. Each task holds about ``tile_rows`` vectors and as many queries,
    regardless of skew in leaf sizes.

    A vector is dropped from either input if it is null or zero, contains a null or non-finite value, differs from the
    most common dimension in ``rows``, or has no id. Rows are deduplicated by id, keeping the valid vector that sorts
    last. Other columns are ignored. If either input is empty, the result is empty.
    """
    if (
        min(k, trees, leaf_rows, sample_rows, probe_queries, tile_rows) < 1
        or not 0 < recall <= 1
    ):
        raise ValueError("all sizes must be positive, and recall above 0 and at most 1")
    with scratch_tables() as store:
        vectors = store(deduplicate_vectors_by_id(rows, id_column, vector_column))
        length, _ = most_common_dimension(vectors)
        valid_queries = store(
            deduplicate_vectors_by_id(queries, id_column, vector_column).filter(
                F.size("vector") == length
            )
        )
        if not (query_count := valid_queries.count()):
            return _explode_with_rank(
                rows.sparkSession.createDataFrame([], _TOP_K_SCHEMA), id_column
            )

        vectors = store(
            _limit_duplicate_vectors(vectors.filter(F.size("vector") == length), k + 1)
        )
        vector_count = vectors.count()
        max_norm = vectors.agg(
            F.max(F.aggregate("vector", F.lit(0.0), lambda norm, x: F.hypot(norm, x)))
        ).first()[0]
        sample = bounded_sample(vectors, "id", sample_rows, vector_count).toArrow()
        forest = Forest.grow(
            as_matrix(sample["vector"], length), max_norm, trees, leaf_rows, seed
        )
        probes = bounded_sample(
            valid_queries, "id", probe_queries, query_count
        ).toArrow()
        leaves = _estimate_leaves_for_recall(forest, vectors, probes, k, recall)

        # Shard by subtree so that a query is shuffled once per shard rather than once per leaf.
        shard_leaves = max(
            1, forest.leaves_per_tree >> (vector_count // tile_rows).bit_length()
        )
        routed_vectors = _route_to_shards(
            vectors, length, shard_leaves, partial(_compute_index_routes, forest), store
        )
        query_router = partial(
            _compute_search_routes,
            forest,
            leaves=leaves,
            least_rows=k + 1,
            shard_leaves=shard_leaves,
        )
        partitioned_queries = valid_queries.repartition(
            shuffle_partitions(rows.sparkSession), "id"
        )
        routed_queries = _route_to_shards(
            partitioned_queries, length, shard_leaves, query_router, store
        )
        candidates = _tiles(routed_vectors, routed_queries, tile_rows).applyInArrow(
            lambda left, right: _rerank(left, right, length, k), _TOP_K_SCHEMA
        )
        return materialize(_explode_with_rank(_merge_top_k(candidates, k), id_column))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids for each distinct vector.

    Spark also applies this limit before the shuffle, so a heavily duplicated vector does not cause partition skew.
    """
    row_number = F.expr("ROW_NUMBER() OVER (PARTITION BY vector ORDER BY id)")
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= max_copies)
        .drop("place")
    )


class _TopKAccumulator:
    """Tracks the running top ``k`` candidates for each query in a batch."""

    def __init__(self, queries: pa.Table, length: int, k: int):
        self._query_ids = queries["id"].to_numpy()
        self._queries = as_matrix(queries["vector"], length)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), np.nan)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` against the queries at ``query_indices`` and update their top ``k``."""
        k, id_order = self._ids.shape[1], np.argsort(ids)
        ids, vectors = ids[id_order], vectors[id_order]
        for batch in np.array_split(
            query_indices,
            math.ceil(len(query_indices) * len(ids) / _SCORE_BATCH_SIZE) or 1,
        ):
            # Unlike a matrix product, einsum sums every pair in the same order, so equal vectors tie exactly.
            new_scores = np.einsum("qd,vd->qv", self._queries[batch], vectors)
            new_scores, new_ids = _select_top_k(new_scores, ids, k + 1)
            new_scores[self._query_ids[batch, None] == new_ids] = np.nan
            scores = np.hstack([self._scores[batch], new_scores])
            candidate_ids = np.hstack([self._ids[batch], new_ids])
            top_indices = (
                np.arange(len(batch))[:, None],
                np.lexsort((candidate_ids, -scores))[:, :k],
            )
            self._scores[batch], self._ids[batch] = (
                scores[top_indices],
                candidate_ids[top_indices],
            )

    def table(self) -> pa.Table:
        valid_mask = ~np.isnan(self._scores)
        ids, scores = (
            to_list_array(values[valid_mask], valid_mask.sum(axis=1))
            for values in (self._ids, self._scores)
        )
        return pa.table({"query_id": self._query_ids, "ids": ids, "scores": scores})


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's ``k`` largest scores and their ids without sorting. Ties go to the leftmost column."""
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] <= k:
        return scores, ids
    filled_scores = np.fmax(scores, -np.inf)
    threshold = np.partition(filled_scores, -k, axis=1)[:, -k, None]
    above = filled_scores > threshold
    tied = filled_scores == threshold
    top_k_mask = above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )
    return scores[top_k_mask].reshape(-1, k), ids[top_k_mask].reshape(-1, k)


def _estimate_leaves_for_recall(
    forest: Forest, vectors: DataFrame, probes: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many leaves must be searched to reach the target ``recall`` on the probe queries."""
    length = forest.length

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(probes, length, k)
        for batch in batches:
            top_k.offer(
                np.arange(len(probes)),
                batch["id"].to_numpy(),
                as_matrix(batch["vector"], length),
            )
        yield from top_k.table().to_batches()

    exact_neighbours = _merge_top_k(
        vectors.mapInArrow(brute_force_top_k, _TOP_K_SCHEMA), k
    ).selectExpr("query_id", "EXPLODE(ids) AS id")
    ground_truth = vectors.join(F.broadcast(exact_neighbours), "id").toArrow()
    neighbour_leaves = forest.leaves_of(as_matrix(ground_truth["vector"], length))
    query_ids = ground_truth["query_id"].to_numpy()
    first_hit_ranks = [1]
    for query_id, query in zip(
        probes["id"].to_numpy(), as_matrix(probes["vector"], length)
    ):
        remaining = [
            set(leaves) for leaves in neighbour_leaves[query_ids == query_id].tolist()
        ]
        target_leaves = set().union(*remaining)
        for leaf_rank, leaf in enumerate(forest.search(query), 1):
            if leaf in target_leaves:
                first_hit_ranks += [leaf_rank for leaves in remaining if leaf in leaves]
                remaining = [leaves for leaves in remaining if leaf not in leaves]
            if not remaining:
                break
    return int(np.quantile(first_hit_ranks, recall, method="higher"))


def _compute_index_routes(forest: Forest, vectors: np.ndarray) -> pa.Array:
    leaves = forest.leaves_of(vectors)
    return to_list_array(
        to_list_array(leaves.ravel(), np.ones(leaves.size, int)),
        np.full(len(leaves), leaves.shape[1]),
    )


def _compute_search_routes(
    forest: Forest, queries: np.ndarray, leaves: int, least_rows: int, shard_leaves: int
) -> pa.Array:
    query_leaves = [
        np.sort(np.array(forest.best_leaves(query, leaves, least_rows), np.int32))
        for query in queries
    ]
    counts_per_shard = [
        np.unique(leaf_ids // shard_leaves, return_counts=True)[1]
        for leaf_ids in query_leaves
    ]
    return to_list_array(
        to_list_array(np.concatenate(query_leaves), np.concatenate(counts_per_shard)),
        [len(counts) for counts in counts_per_shard],
    )


def _route_to_shards(
    vectors: DataFrame,
    length: int,
    shard_leaves: int,
    router: Callable[[np.ndarray], pa.Array],
    store: Store,
) -> DataFrame:
    """Explode each vector into one row per list of ``leaves`` returned by ``router``, and add its ``shard``."""

    @F.arrow_udf("array<array<int>>")
    def compute_routes(batch: pa.Array) -> pa.Array:
        return router(as_matrix(batch, length))

    routed = store(vectors.withColumn("routes", compute_routes("vector")))
    exploded = routed.selectExpr("id", "vector", "EXPLODE(routes) AS leaves")
    return exploded.selectExpr("*", f"leaves[0] DIV {shard_leaves} AS shard")


def _tiles(filed: DataFrame, sent: DataFrame, tile_rows: int):
    """Cogroup the indexed vectors (``filed``) and the routed queries (``sent``) by tile.

    To handle skew, an oversized side of a shard is salted into buckets. Each bucket is then paired with every bucket
    of the other side.
    """

    def count_salt_buckets(rows: DataFrame, side: str) -> DataFrame:
        return aggregate_by(
            rows,
            ["shard"],
            **{f"{side}_parts": f"GREATEST(BIGINT(ROUND(COUNT(*) / {tile_rows})), 1)"},
        )

    # Small enough to broadcast: one row per shard, and there are no more shards than leaves.
    bucket_counts = F.broadcast(
        count_salt_buckets(filed, "filed").join(
            count_salt_buckets(sent, "sent"), "shard"
        )
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str):
        salted = rows.join(bucket_counts, "shard").selectExpr(
            *rows.columns,
            f"PMOD(XXHASH64(id), {side}_parts) AS {side}_part",
            f"EXPLODE(SEQUENCE(0L, {other_side}_parts - 1)) AS {other_side}_part",
        )
        return salted.groupBy("shard", "filed_part", "sent_part")

    return group_by_tile(filed, "filed", "sent").cogroup(
        group_by_tile(sent, "sent", "filed")
    )


def _rerank(filed: pa.Table, queries: pa.Table, length: int, k: int) -> pa.Table:
    """Return each query's top ``k`` within a tile, scoring only the vectors in the leaves it was routed to."""
    ids = filed["id"].to_numpy()
    vectors = as_matrix(filed["vector"], length)
    vector_indices = _group_rows_by_leaf(filed)
    query_indices = _group_rows_by_leaf(queries)
    top_k = _TopKAccumulator(queries, length, k)
    for leaf in vector_indices.keys() & query_indices.keys():
        top_k.offer(
            query_indices[leaf],
            ids[vector_indices[leaf]],
            vectors[vector_indices[leaf]],
        )
    return top_k.table()


def _group_rows_by_leaf(rows: pa.Table) -> dict[int, np.ndarray]:
    leaf_lists = rows["leaves"].combine_chunks()
    leaves = pc.list_flatten(leaf_lists).to_numpy()
    row_indices = pc.list_parent_indices(leaf_lists).to_numpy()
    order = np.argsort(leaves)
    return {
        leaf: row_indices[order[run]] for leaf, run in iter_value_runs(leaves[order])
    }


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into one top-``k`` row, streaming them to bound memory use."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            ids, unique_indices = np.unique(
                np.append(ids, batch["ids"].flatten()), return_index=True
            )
            scores = np.append(scores, batch["scores"].flatten())[unique_indices]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            query_id = batch["query_id"][:1]
            ids = ids[top_indices]
            scores = scores[top_indices]
        list_columns = {
            "ids": to_list_array(ids, [len(ids)]),
            "scores": to_list_array(scores, [len(ids)]),
        }
        yield pa.record_batch({"query_id": query_id, **list_columns})

    return candidates.groupBy("query_id").applyInArrow(merge, _TOP_K_SCHEMA)


def _explode_with_rank(best: DataFrame, id_column: str) -> DataFrame:
    exploded = best.selectExpr(
        "query_id", "POSEXPLODE(ARRAYS_ZIP(ids, scores)) AS (place, found)"
    )
    return exploded.selectExpr(
        "query_id",
        "place + 1 AS rank",
        f"found.ids AS `{id_column}`",
        "found.scores AS score",
    )
