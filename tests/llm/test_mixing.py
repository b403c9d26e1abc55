"""Tests for cube method invariants and for source mixing against targets computed in plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpora import (
    index_by_key,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from made_up import collect_sorted_rows

from tillhouse.llm import cube
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tillhouse.llm.queries import source_mix


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        uncapped_weight = sum(weights[name] for name in sizes.keys() - targets.keys())
        shares = {
            name: remaining * weights[name] / uncapped_weight
            for name in sizes.keys() - targets.keys()
        }
        capped = {
            name: max_copies * sizes[name]
            for name, share in shares.items()
            if share > max_copies * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


@pytest.mark.parametrize(
    "sizes",
    [
        np.arange(60.0) ** 2,
        np.zeros(40),
        *(np.array([first, *[3] * 39]) for first in (3.0, 1000.0, 0.0)),
    ],
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    probabilities = np.full(len(sizes), 0.3)
    rng = np.random.default_rng(1)
    flight_results = np.array([cube.fly(sizes, probabilities, rng) for _ in range(600)])
    assert flight_results.sum(axis=1) == pytest.approx(probabilities.sum())
    assert flight_results @ sizes == pytest.approx(probabilities @ sizes)
    assert cube.is_undecided(flight_results).sum(axis=1).max() <= cube.MAX_LANDING_UNITS
    assert flight_results.min() == 0 and flight_results.max() == 1
    assert flight_results.mean(axis=0) == pytest.approx(0.3, abs=0.075)


def test_landing_phase_picks_rounding_closest_to_totals():
    rounded = cube.run_landing_phase(
        np.array([9.0, 10, 20, 30, 40]), np.array([1, 0.6, 0.4, 0.4, 0.6])
    )
    assert rounded.tolist() == [1, 1, 0, 0, 1]


def test_sample_mix_matches_expected_targets(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    actual = index_by_key(source_mix(spark, sample_dir))
    sizes, sampled_sizes, max_doc_sizes = Counter(), Counter(), Counter()
    for doc in docs:
        row = actual[doc["doc_id"]]
        assert row["size"] == len(split_words(doc["text"])) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
        max_doc_sizes |= {doc["source"]: row["size"]}
    targets = compute_expected_targets(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    for row in actual.values():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )
    rel_errors = [
        abs(sampled_sizes[name] / targets[name] - 1)
        for name in sizes
        if targets[name] < 2 * sizes[name]
    ]
    assert np.median(rel_errors) < 0.002


def test_large_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(2)
    texts = ["w " * int(rng.lognormvariate(3, 1)) for _ in range(3000)]
    docs = make_documents_df(
        spark, texts, source=["hot" if i % 5 else "cold" for i in range(3000)]
    )
    plans = [
        plan_mix(df, {"hot": 2, "cold": 1}, block_documents=60)
        for df in (docs, docs.repartition(7))
    ]
    assert collect_sorted_rows(plans[0], "doc_id", "copies") == collect_sorted_rows(
        plans[1], "doc_id", "copies"
    )
    totals = (
        plans[0]
        .groupBy("target", "source_size")
        .agg({"taken": "sum", "copies": "sum", "doc_id": "count"})
    )
    for row in totals.collect():
        assert row["sum(taken)"] == pytest.approx(row.target, abs=10)
        assert row["sum(copies)"] == pytest.approx(
            row["count(doc_id)"] * row.target / row.source_size, abs=2
        )
    reseeded_plan = plan_mix(docs, {"hot": 2, "cold": 1}, seed=1)
    assert collect_sorted_rows(
        reseeded_plan, "doc_id", "copies"
    ) != collect_sorted_rows(plans[0], "doc_id", "copies")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(spark, [""] * 6, source=[None, "é", "a", "Z", "", "a"])
    assert collect_sorted_rows(assign_cyclic_weights(docs, [3, 1, 2])) == [
        (None, 1),
        ("", 3),
        ("Z", 1),
        ("a", 2),
        ("é", 3),
    ]


def test_handles_edge_case_rows_and_preserves_columns(spark):
    texts = ["a b", "a b", "w " * 500_000, None, "", "c"]
    ids = [1, 1, None, 2, 3, 4]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, texts, ids, source=[None, None, "", "blank", "blank", "unlisted"]
        )
    )
    weights = {None: 1, "": 1, "blank": 5, "absent": 9}
    assert collect_sorted_rows(
        plan_mix(docs, weights, budget=9),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "draw",
    ) == [
        (None, 500_000, 500_000, 1e6, 1_000_000, "mine"),
        *[(1, 2, 4, 8, 4, "mine")] * 2,
        (2, 0, 0, 0, 0, "mine"),
        (3, 0, 0, 0, 0, "mine"),
        (4, 1, 1, 0, 0, "mine"),
    ]
    mixed = mix_sources(docs, weights, budget=9)
    assert mixed.columns == docs.columns
    assert (
        collect_sorted_rows(mixed, "doc_id", "copies")
        == [(None, "mine")] * 2 + [(1, "mine")] * 4
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [], source=pa.array([], pa.string()))
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []
