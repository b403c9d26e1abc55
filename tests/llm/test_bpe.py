"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding. The texts are synthetic."""

import hashlib
import random

import pytest
import tiktoken
from corpora import (
    index_by_key,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import collect_sorted_rows
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.queries import token_round_trip

RANDOM_ORDER_EXPR = "XXHASH64(REFLECT('java.lang.System', 'nanoTime'))"


def build_tiktoken_encoding(
    vocabulary: bpe.Vocabulary, pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=pattern,
        mergeable_ranks=dict(vocabulary.ranks),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def unsplit(vocabulary):
    return build_tiktoken_encoding(vocabulary, "(?s).+")


@settings(max_examples=500, deadline=None, database=None)
@given(word=st.text(min_size=1) | st.text("aab =.0", min_size=1, max_size=80))
def test_merge_word_matches_tiktoken(vocabulary, unsplit, word):
    assert bpe.merge_word(word.encode(), vocabulary.ranks) == unsplit.encode_ordinary(
        word
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_round_trip_across_blocks_and_buckets(spark, name):
    vocabulary = bpe.Vocabulary.load(name)
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "It's  1984,\r\n\n we'VE \t",
        "<|endoftext|>",
        "\x00\x1c\x85\xa0 x",
        "héllo 世界 👩‍👩‍👧 ½٣",
    ]
    texts += [
        "a" * 20_000,
        generate_prose(rng, 100_000),
        *(generate_prose(rng, 30) for _ in range(200)),
    ]
    texts += ["".join(chr(rng.randrange(0x800)) for _ in range(50)) for _ in range(100)]
    docs = with_conflicting_columns(make_documents_df(spark, texts)).repartition(3)
    actual = index_by_key(
        bpe.decode(bpe.encode(docs, vocabulary, block_bytes=5_000), vocabulary)
    )
    expected = build_tiktoken_encoding(vocabulary).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [
        (row["token_ids"], row["n_tokens"]) for _, row in sorted(actual.items())
    ] == [(i, len(i)) for i in expected]
    assert [row["decoded"].decode() for _, row in sorted(actual.items())] == [
        text or "" for text in texts
    ]


def test_sample_documents_match_tiktoken_and_round_trip(spark, sample_dir, vocabulary):
    reference_encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = reference_encoding.encode_ordinary(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"] or "")
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(token_round_trip(spark, sample_dir)) == sorted(expected)


def test_handles_duplicate_rows_null_ids_and_identical_blocks(spark, vocabulary):
    docs = make_documents_df(spark, ["a", "a", None], [1, 1, None]).coalesce(1)
    encoded_df = bpe.encode(docs.union(docs), vocabulary, block_bytes=1)
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "token_ids")
        == [(None, [])] * 2 + [(1, [64])] * 4
    )


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[64, 65], [], None, [64, 10**6], [None], [-1], [127]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, token_ids array<long>"
    )
    decoded = [
        row[1]
        for row in collect_sorted_rows(bpe.decode(df, vocabulary), "n", "decoded")
    ]
    assert decoded == [b"ab", b"", b"", None, None, None, b"\xc3"]


def test_texts_are_split_and_shuffled_once(spark, sample_dir, vocabulary, capsys):
    encoded_df = bpe.encode(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), vocabulary
    )
    encoded_df.collect()
    encoded_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("MapInArrow") == 1


def test_result_is_unchanged_after_recomputing_lost_shuffle_output(spark, vocabulary):
    rng = random.Random(2)
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    texts = [generate_prose(rng, 30) for _ in range(300)]
    # Sort by a hash of the clock to simulate nondeterministic row order after a shuffle.
    shuffled_df = (
        make_documents_df(spark, texts)
        .repartition(3, "doc_id")
        .sortWithinPartitions(F.expr(RANDOM_ORDER_EXPR))
    )
    encoded_df = bpe.encode(
        shuffled_df.mapInArrow(lambda batches: batches, shuffled_df.schema),
        vocabulary,
        block_bytes=3_000,
    )
    initial_rows = collect_sorted_rows(encoded_df)

    *_, request_shuffle_id, _response_shuffle_id = sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    )
    tracker.unregisterAllMapAndMergeOutput(request_shuffle_id)
    assert (
        collect_sorted_rows(encoded_df) == initial_rows
        and tracker.getNumAvailableOutputs(request_shuffle_id) == 3
    )
    assert [ids for _, ids, _ in initial_rows] == build_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
