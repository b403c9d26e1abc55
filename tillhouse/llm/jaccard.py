"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning (based on Rong et al., 2017).

The global n-gram ordering is split into fragments, and each document into one segment per fragment. A pair's overlap
is computed separately for each fragment, in different tasks, and the partial overlaps are summed.

Prefix filtering limits the candidates: only pairs that share one of their rarest shingles can meet the threshold. A
cluster of near-duplicates would still produce a quadratic number of candidates, so the join runs in two passes. The
first compares each document only with the hub (the most representative document) of each of its prefix shingles, which
connects such a cluster with about one pair per member. The second compares all remaining candidates that span
*different* components. Pairs within a component are skipped because they cannot change the result.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.scratch import scratch_tables
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.llm.texts import sanitize_text
from tillhouse.operators.rows import keep_first_per_key, lookup, aggregate_by
from tillhouse.session import materialize


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    block_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct n-grams
    of ``width`` words, or a single shingle of all its words if it is shorter. Two documents match if their Jaccard
    similarity is at least ``threshold``. The comparison uses integer arithmetic, so pairs exactly at the threshold
    match. Text is never truncated.

    Null text or text without words has no shingles and matches nothing. Rows with a null id are dropped. Rows with a
    duplicate id each get their own shingle set and output row, and share a component. Other columns are ignored, and
    empty input produces empty output.
    """
    if width < 1 or fragments < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and fragments must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )

    with scratch_tables() as store:
        shingled = build_shingle_sets(
            texts.filter("id IS NOT NULL"),
            width,
            min_similarity,
            fragments,
            block_bytes,
        )
        sets = store(shingled.withColumn("row", F.monotonically_increasing_id()))
        candidates = sets.filter("SIZE(prefix) > 0")
        unique_sets = store(
            keep_first_per_key(
                candidates.drop("segments"), ["fingerprint"], ["id", "row"]
            )
        )
        duplicate_edges = lookup(
            candidates, unique_sets, ["fingerprint"], ["id AS original"], how="inner"
        ).select("id", "original")

        postings = store(_build_shared_prefix_postings(unique_sets, min_similarity))
        hub_pairs = store(_find_hub_pairs(postings))
        hub_components = connected_components(
            _links_among(hub_pairs, sets, fragments, min_similarity), store
        )
        remaining_pairs = store(
            _find_cross_component_pairs(
                store(_with_component(postings, hub_components))
            ).subtract(hub_pairs)
        )
        edges = (
            _links_among(remaining_pairs, sets, fragments, min_similarity)
            .union(hub_components)
            .union(duplicate_edges)
        )

        result = _with_component(
            sets.select("id", "size"), connected_components(edges, store)
        )
        return materialize(result.toDF(id_column, "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_components` component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    components = jaccard_components(
        docs, id_column=id_column, text_column=text_column, **options
    )
    canonical_ids = components.filter(
        F.col(id_column) == F.col("component_id")
    ).selectExpr("component_id AS id")
    keyed_docs = docs.select(
        F.col(id_column).cast("long").alias("id"), F.struct("*").alias("doc")
    )
    return keep_first_per_key(
        keyed_docs.join(canonical_ids, "id", "left_semi"),
        ["id"],
        [f"doc.`{text_column}`"],
    ).select("doc.*")


def _build_shared_prefix_postings(unique_sets: DataFrame, least: Fraction) -> DataFrame:
    """Return one posting per set and prefix shingle, with the shingle's ``hub``, for shingles in multiple prefixes.

    If a shingle is the first that two sets share, their overlap is bounded by the shingles from that position onward.
    ``reach`` is the largest partner size for which this bound still meets the threshold. Two sets can therefore match
    only if each one's size is within the other's ``reach``, which implies ``size <= reach`` for the smaller set. Among
    the sets that satisfy this, the hub is the one whose rarest shingle is most frequent. For a document and its edited
    copies, this selects the original.
    """
    exploded = unique_sets.selectExpr("*", "POSEXPLODE(prefix) AS (place, shingle)")
    reach_expr = f"(shared - place) * {least.numerator + least.denominator} DIV {least.numerator} - size AS reach"
    postings = exploded.selectExpr(
        "shingle", "row", "id", "size", "rarest_count", reach_expr
    )
    hub_expr = (
        "MAX(IF(size <= reach, STRUCT(rarest_count, id, row, size, reach), NULL))"
    )
    hubs = aggregate_by(postings, ["shingle"], hub=hub_expr, holders="COUNT(*)").filter(
        "holders > 1 AND hub IS NOT NULL"
    )
    return lookup(
        postings.drop("rarest_count"), hubs, ["shingle"], ["hub"], how="inner"
    )


def _find_hub_pairs(postings: DataFrame) -> DataFrame:
    candidates = postings.filter(
        "row != hub.row AND size <= hub.reach AND hub.size <= reach"
    )
    return candidates.selectExpr(
        "LEAST(row, hub.row) AS one", "GREATEST(row, hub.row) AS other"
    ).distinct()


def _find_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return pairs from different components that share a prefix shingle and are within each other's ``reach``.

    Postings are joined to per-component aggregates first, so pairs within a component are never enumerated.
    """
    smaller_side = postings.filter("size <= reach").withColumnRenamed(
        "component_id", "their_component"
    )
    component_bounds = aggregate_by(
        smaller_side,
        ["shingle", "their_component"],
        least_size="MIN(size)",
        most_reach="MAX(reach)",
    )
    candidate_components = lookup(
        postings,
        component_bounds,
        ["shingle"],
        ["their_component", "least_size", "most_reach"],
        how="inner",
        where="their_component != component_id AND least_size <= LEAST(size, reach) AND size <= most_reach",
    )
    pairs = lookup(
        candidate_components,
        smaller_side,
        ["shingle", "their_component"],
        ["row AS their_row", "size AS their_size", "reach AS their_reach"],
        how="inner",
        where="their_size <= LEAST(size, reach) AND size <= their_reach",
    )
    return pairs.selectExpr(
        "LEAST(row, their_row) AS one", "GREATEST(row, their_row) AS other"
    )


def _links_among(
    pairs: DataFrame, sets: DataFrame, fragments: int, least: Fraction
) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and return the id pairs with Jaccard similarity >= ``least``."""
    segments = sets.selectExpr(
        "row", "id", "size", "POSEXPLODE(segments) AS (fragment, shingles)"
    )
    pair_fragments = pairs.selectExpr(
        "one", "other", f"EXPLODE(SEQUENCE(0, {fragments - 1})) AS part"
    )
    for side, alias in (("one", "a"), ("other", "b")):
        pair_fragments = pair_fragments.join(
            segments.alias(alias),
            F.expr(f"{side} = {alias}.row AND part = {alias}.fragment"),
        )
    partial_overlaps = pair_fragments.selectExpr(
        "one",
        "other",
        "a.id AS one_id",
        "b.id AS other_id",
        "a.size + b.size AS sizes",
        "SIZE(ARRAY_INTERSECT(a.shingles, b.shingles)) AS overlap",
    )
    total_overlaps = aggregate_by(
        partial_overlaps,
        ["one", "other", "one_id", "other_id", "sizes"],
        overlap="SUM(overlap)",
    )
    meets_threshold = (
        f"overlap * {least.denominator} >= (sizes - overlap) * {least.numerator}"
    )
    return total_overlaps.filter(meets_threshold).select("one_id", "other_id")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
