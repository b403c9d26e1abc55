"""Tests for the compression-based classifier, evaluated on held-out labels. The low-quality texts are synthetic."""

import random
import zlib

import pytest
from corpora import (
    index_by_key,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from made_up import collect_sorted_rows

from tillhouse.llm.quality import drop_poor_quality, fit_quality_model, score_quality
from tillhouse.llm.queries import train_quality_model, quality_scores

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    return " ".join(f"{word.upper()}$$$" for word in generate_prose(rng, 80).split())


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 150) if i % 3 else generate_low_quality_text(rng)
        for i in range(120)
    ]
    return make_documents_df(spark, texts), spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(120)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(*corpus)


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    actual = index_by_key(quality_scores(spark, sample_dir))
    assert len(actual) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in actual.values()
    )
    eval_pairs = [
        (actual[row["doc_id"]], row["quality"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    eval_pairs = [(row, label) for row, label in eval_pairs if row["held_out"]]
    for target_label in (0, 1):
        correct = [
            row["predicted"] == label
            for row, label in eval_pairs
            if label == target_label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0
    assert sum((row["score"] - label) ** 2 for row, label in eval_pairs) < 0.03 * len(
        eval_pairs
    )


def test_held_out_labels_do_not_leak_into_training(corpus):
    docs, labels = corpus
    flipped = labels.selectExpr(
        "doc_id", "IF(CRC32(STRING(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    assert train_quality_model(docs, labels) == train_quality_model(
        docs.repartition(5), flipped
    )


def test_training_ignores_duplicate_conflicting_and_missing_labels(
    spark, corpus, model
):
    docs, labels = corpus
    extra_docs = make_documents_df(
        spark, [None, " ", "torn", "unsure", "nameless"], [200, 201, 202, 203, None]
    )
    extra_labels = [
        (200, 1),
        (201, 0),
        (202, 0),
        (202, 1),
        (203, None),
        (None, 1),
        (204, 1),
    ]
    labels = labels.union(labels).union(
        spark.createDataFrame(extra_labels, LABEL_SCHEMA)
    )
    assert fit_quality_model(docs.union(docs).union(extra_docs), labels) == model


def test_scores_edge_case_texts(spark, model):
    rng = random.Random(2)
    mixed_quality_text = generate_prose(rng, 500) + " ".join(
        generate_low_quality_text(rng) for _ in range(20)
    )
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                None,
                "",
                " \n",
                generate_prose(rng, 400),
                generate_low_quality_text(rng),
                mixed_quality_text,
            ],
        )
    )
    actual = collect_sorted_rows(
        score_quality(docs, model), "doc_id", "predicted", "score", "size"
    )
    assert [row[1:] for row in actual[:3]] == [(0, 0.0, "mine")] * 3
    assert [row[1] for row in actual[3:]] == [1, 0, 0]
    assert (
        collect_sorted_rows(
            drop_poor_quality(docs.union(docs), model), "doc_id", "score"
        )
        == [(3, "mine")] * 2
    )


def test_classifies_very_long_texts_correctly(spark, model):
    rng = random.Random(3)
    docs = make_documents_df(
        spark,
        [
            generate_prose(rng, 400_000),
            " ".join(generate_low_quality_text(rng) for _ in range(4000)),
        ],
    )
    assert collect_sorted_rows(
        score_quality(docs, model), "doc_id", "score > 0.9", "score < 0.1"
    ) == [(0, 1, 0), (1, 0, 1)]


def test_training_sample_respects_row_and_byte_limits(corpus):
    assert len(fit_quality_model(*corpus, sample_rows=20).good_dictionary) < 10 * 1200
    assert (
        0
        < len(fit_quality_model(*corpus, sample_bytes=30_000).good_dictionary)
        < 16_000
    )


def test_falls_back_to_class_prior_with_fewer_than_two_classes(spark, corpus):
    docs, labels = corpus
    assert (
        fit_quality_model(make_documents_df(spark, []), labels).scorer()("any") == 0.5
    )
    assert fit_quality_model(docs, labels.filter("quality = 1")).scorer()(
        "any"
    ) == pytest.approx(81 / 82)


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(make_documents_df(spark, []), model).collect() == []
