"""Tests for each pipeline stage, using the sample documents plus injected synthetic edge cases."""

from collections import Counter

import pytest
from corpora import CONFLICTING_COLUMNS, read_table_rows, with_conflicting_columns
from made_up import collect_sorted_rows

import corpus_pipeline
from tillhouse.llm.personal_data import personal_data_finder
from tillhouse.session import materialize

NEAR_COPY, JUNK, PERSONAL, NULL_TEXT, REPEATED = range(10**6, 10**6 + 5)


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict[str, list[dict]]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    good_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    sample = read_table_rows(sample_dir, "documents")
    texts = [
        row["text"]
        for row in sample
        if row["doc_id"] in good_ids and row["n_chars"] > 2000
    ]
    reversed_texts = [" ".join(reversed(text.split())) for text in texts]
    injected_rows = [
        (NEAR_COPY, f"{texts[0]} and the", "src1"),
        (JUNK, " ".join(f"{word.upper()}!!" for word in texts[1].split()), "src1"),
        (PERSONAL, f"{reversed_texts[2]} kim@example.com", "src1"),
        (NULL_TEXT, None, "src1"),
        (None, reversed_texts[3], "src1"),
        *[(REPEATED, reversed_texts[4], None)] * 2,
    ]
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs = docs.unionByName(
        spark.createDataFrame(injected_rows, "doc_id long, text string, source string"),
        True,
    )
    stage_dfs = {"input": (docs := with_conflicting_columns(docs))}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = docs = materialize(stage(spark, docs, sample_dir))
    return {name: df.toArrow().to_pylist() for name, df in stage_dfs.items()}


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(results[name][0]) == list(results["input"][0])
        assert {results[name][0][column] for column in CONFLICTING_COLUMNS} == {"mine"}


def test_quality_stage_drops_low_quality_and_keeps_good_documents(results, sample_dir):
    retained_ids = count_doc_ids(results["quality"])
    assert JUNK not in retained_ids and NULL_TEXT not in retained_ids
    for label in (0, 1):
        labelled_ids = [
            row["doc_id"]
            for row in read_table_rows(sample_dir, "labels")
            if row["quality"] == label
        ]
        correct = [(doc_id in retained_ids) == label for doc_id in labelled_ids]
        assert sum(correct) >= 0.95 * len(correct)


def test_deduplication_keeps_one_document_per_group(results):
    before = results["quality"]
    after = results["near_duplicates"]
    assert (
        count_doc_ids(before)[NEAR_COPY],
        count_doc_ids(after)[NEAR_COPY],
        count_doc_ids(before)[REPEATED],
        count_doc_ids(after)[REPEATED],
    ) == (1, 0, 2, 1)
    assert len({row["text"] for row in after}) == len(after) > 0.7 * len(before)


def test_redacts_only_personal_data(results):
    find_pii = personal_data_finder()
    before = {row["doc_id"]: row["text"] for row in results["near_duplicates"]}
    assert find_pii(before[PERSONAL]) and count_doc_ids(
        results["personal_data"]
    ) == count_doc_ids(results["near_duplicates"])
    for row in results["personal_data"]:
        assert not find_pii(row["text"]) and row["n_chars"] == len(row["text"])
        assert row["text"] == before[row["doc_id"]] or find_pii(before[row["doc_id"]])


def test_mix_is_upsampled_by_50_percent_and_fully_tokenized(results):
    before, after = (
        sum(len(row["text"].split()) for row in results[name])
        for name in ("personal_data", "mix")
    )
    assert (
        after == pytest.approx(1.5 * before, rel=0.01)
        and max(count_doc_ids(results["mix"]).values()) == 2
    )
    assert count_doc_ids(results["tokens"]) == count_doc_ids(results["mix"])
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in results["tokens"]
    )


def test_each_stage_handles_null_values(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    null_docs = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", None, None, None)], docs.schema
    )
    row_counts = {
        name: len(collect_sorted_rows(stage(spark, null_docs, sample_dir)))
        for name, stage in corpus_pipeline.STAGES
    }
    assert row_counts == {
        "quality": 0,
        "near_duplicates": 2,
        "personal_data": 2,
        "mix": 0,
        "tokens": 2,
    }


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
