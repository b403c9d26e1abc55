"""Tests for the Jaccard similarity join against an all-pairs Python reference. The texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from corpora import (
    index_by_key,
    make_documents_df,
    generate_prose,
    compute_component_ids,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from made_up import collect_sorted_rows

from tillhouse.llm import jaccard
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard import drop_near_duplicates, jaccard_components
from tillhouse.llm.queries import near_copy_groups
from tillhouse.llm.scratch import scratch_tables


def brute_force_components(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    def extract_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingles = {key: extract_shingles(text) for key, text in texts.items()}
    min_similarity = Fraction(threshold)
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and n >= min_similarity * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return sorted(
        (key, len(shingles[key]), root)
        for key, root in compute_component_ids(shingles, edges).items()
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_prose(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words or ["left"])


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(4, "0.85", 8), (2, "0.6", 3)]
)
def test_chained_edits_match_brute_force_across_blocks_and_buckets(
    spark, width, threshold, fragments
):
    rng = random.Random(width)
    texts = [generate_prose(rng, rng.choice([3, 12, 60, 200])) for _ in range(12)]
    for _ in range(400):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    texts = [text + rng.choice(["", " all the usual small print"]) for text in texts]
    ids = rng.sample(range(-500, 500), len(texts))
    result_df = jaccard_components(
        make_documents_df(spark, texts, ids).repartition(3),
        width=width,
        threshold=float(threshold),
        fragments=fragments,
        block_bytes=7_500,
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        dict(zip(ids, texts)), width, threshold
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert collect_sorted_rows(
        near_copy_groups(spark, sample_dir)
    ) == brute_force_components(texts, 4, "0.85")


def test_edge_case_texts_and_inclusive_threshold(spark):
    long_text = generate_prose(random.Random(1), 300_000)
    words = [f"w{n}" for n in range(23)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0b\x0cB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 6,
        "x " * 4,
        "x " * 3,
    ]
    texts += [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        long_text,
        f"{long_text} and more",
    ]
    result_df = jaccard_components(
        with_conflicting_columns(make_documents_df(spark, texts)),
        width=4,
        threshold=0.85,
    )
    expected = brute_force_components(dict(enumerate(texts)), 4, "0.85")
    assert collect_sorted_rows(result_df) == expected
    assert [(key, root) for key, _, root in expected if key != root] == [
        (5, 4),
        (11, 10),
        (14, 13),
        (17, 16),
    ]


def test_handles_duplicate_and_null_ids(spark):
    docs = make_documents_df(
        spark, ["a", "a", "b", "b", "a", "c", "c"], [1, 5, 5, 9, None, 7, 7]
    )
    actual = collect_sorted_rows(jaccard_components(docs), "doc_id", "component_id")
    assert actual == [(1, 1), (5, 1), (5, 1), (7, 7), (7, 7), (9, 1)]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "id", "doc") == [
        (1, "a", "mine", "mine"),
        (7, "c", "mine", "mine"),
    ]


def test_empty_input(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


def test_large_near_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_links_among = jaccard._links_among
    monkeypatch.setattr(
        jaccard,
        "_links_among",
        lambda *args: pair_counts.append(args[0].count())
        or original_links_among(*args),
    )
    words = generate_prose(random.Random(2), 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(2000)
    ] + [" ".join(words)]
    actual = index_by_key(jaccard_components(make_documents_df(spark, texts)))
    assert {row["component_id"] for row in actual.values()} == {0}
    assert sum(pair_counts) < 2 * len(texts)


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
        (7, 7),
    ] * 2
    expected = compute_component_ids({node for edge in edges for node in edge}, edges)
    with scratch_tables() as checkpoint:
        actual = collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), checkpoint
            )
        )
    assert actual == sorted(
        (key, root) for key, root in expected.items() if key != root
    )
