"""Byte-level BPE tokenization that encodes each distinct word in the corpus once.

Texts are split into pre-tokens ("words") with their positions. The distinct words are hash-partitioned into buckets
and encoded there; their token IDs are joined back and reassembled by position. Decoding looks up token IDs in the
vocabulary's byte table, which is small enough to ship to every task.
"""

import base64
import heapq
import itertools
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillhouse.llm.blocks import (
    BLOCK_BYTES,
    to_list_array,
    join_through_buckets,
    lengths_to_offsets,
    iter_value_runs,
)
from tillhouse.llm.texts import sanitize_text
from tillhouse.session import shuffle_partitions

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank (also the token ID), plus the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must have no capturing groups")

    @classmethod
    def load(
        cls,
        name: str = "byte_bpe_50k.tiktoken",
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        """Read a rank file, with a base64 token and its rank on each line, from ``folder`` or $TOKENIZER_DIR."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def token_bytes(self) -> pa.RecordBatch:
        """Return a lookup table with each token's ``id`` and ``bytes``."""
        return pa.record_batch(
            {"id": list(self.ranks.values()), "bytes": list(self.ranks)}
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = ("doc_id",),
    and_decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns, ``token_ids`` and the token count ``n_tokens``.

    ``and_decode`` adds the same column as :func:`decode` without a second Python worker per task. Each task holds one
    block of ``block_bytes`` of text, or the distinct words of one shuffle partition, in memory.

    No special tokens are used. Null or empty text yields an empty list. Rows are encoded independently, so duplicates
    are preserved and ``keep`` columns may be null. Other columns are dropped, and empty input yields empty output.
    """
    input_df = docs_df.select(
        F.struct(*keep).alias("kept"), sanitize_text(text_column).alias("text")
    )
    schema = StructType([input_df.schema["kept"]]).add(
        "token_ids", ArrayType(IntegerType())
    )
    encoded_df = join_through_buckets(
        input_df,
        block_bytes,
        ask=partial(
            _split_words,
            pattern=vocabulary.pattern,
            buckets=shuffle_partitions(docs_df.sparkSession),
        ),
        reply=partial(_encode_distinct, ranks=dict(vocabulary.ranks)),
        finish=partial(
            _reassemble, decode_with=vocabulary.token_bytes() if and_decode else None
        ),
        schema=schema.add("decoded", "binary") if and_decode else schema,
    )
    return encoded_df.selectExpr(
        "kept.*", *encoded_df.columns[1:], "BIGINT(SIZE(token_ids)) AS n_tokens"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, replacing any existing column of that name.

    An empty or null list decodes to empty bytes. A list containing a null or out-of-vocabulary ID decodes to null.
    """
    token_bytes = vocabulary.token_bytes()

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, token_bytes)

    return df.withColumn("decoded", decode_udf(ids_column))


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a word's token IDs by repeatedly merging adjacent pairs, lowest rank first and leftmost on ties.

    Candidate merges are kept in a heap to avoid quadratic time on very long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end_by_start = {start: start + 1 for start in range(size)}
    prev_start = list(range(-1, size))
    pairs = (word[start : start + 2] for start in range(size - 1))
    merge_heap = [
        (ranks[pair], start, start + 2)
        for start, pair in enumerate(pairs)
        if pair in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) != end:
            continue
        end_by_start[start], prev_start[end] = end_by_start.pop(middle), start
        if start and (rank := ranks.get(word[prev_start[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := ranks.get(word[start : end_by_start[end]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, end_by_start[end]))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _split_words(
    block: pa.RecordBatch, pattern: str, buckets: int
) -> tuple[tuple, dict[int, tuple]]:
    """Pre-tokenize a block. Return its local state (the word index at each position) and distinct words by bucket."""
    find_words = regex.compile(pattern).findall
    word_to_index = defaultdict(itertools.count().__next__)
    word_indices, text_offsets = array("i"), [0]
    for text in block["text"]:
        word_indices.extend(map(word_to_index.__getitem__, find_words(text.as_py())))
        text_offsets.append(len(word_indices))

    words = [word.encode() for word in word_to_index]
    bucket_ids = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64
    ) % np.uint64(buckets)
    sort_order = np.argsort(bucket_ids, kind="stable")
    sorted_words = [words[index] for index in sort_order.tolist()]
    requests = {
        bucket: _flatten_words(sorted_words[span])
        for bucket, span in iter_value_runs(bucket_ids[sort_order])
    }
    inverse_order = np.argsort(sort_order).astype(np.int32)
    return (
        block["kept"],
        np.array(text_offsets),
        inverse_order[np.asarray(word_indices)],
    ), requests


def _flatten_words(words: list[bytes]) -> tuple[bytes, np.ndarray]:
    return b"".join(words), np.fromiter(map(len, words), np.int32)


def _encode_distinct(
    parcels: Iterator[tuple], ranks: Mapping[bytes, int]
) -> Iterator[tuple]:
    cache: dict[bytes, list[int]] = {}
    for word_bytes, lengths in parcels:
        words = [
            word_bytes[start:end]
            for start, end in itertools.pairwise(lengths_to_offsets(lengths).tolist())
        ]
        cache.update(
            (word, merge_word(word, ranks)) for word in words if word not in cache
        )
        ids = [cache[word] for word in words]
        yield np.fromiter(itertools.chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int32
        )


def _reassemble(
    kept: tuple, replies: list[tuple], decode_with: pa.RecordBatch | None
) -> pa.Table:
    passthrough_columns, text_offsets, word_indices = kept
    empty = np.empty(0, np.int32)
    ids, lengths = map(np.concatenate, zip((empty, empty), *replies))
    ids_by_position = to_list_array(ids, lengths).take(word_indices)
    token_ids = pa.ListArray.from_arrays(
        ids_by_position.offsets.take(text_offsets), ids_by_position.values
    )
    encoded = pa.table({"kept": passthrough_columns, "token_ids": token_ids})
    return (
        encoded
        if decode_with is None
        else encoded.append_column("decoded", _decode_token_ids(token_ids, decode_with))
    )


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.RecordBatch) -> pa.Array:
    """Flatten the ID lists, look up each token's bytes, and concatenate them in order for each list."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    decoded_chunks = [token_bytes["bytes"][:0]]
    for _, span in iter_value_runs(
        np.cumsum(lengths, dtype=np.int64) // _TOKEN_BATCH_SIZE
    ):
        tokens = token_bytes["bytes"].take(
            pc.index_in(id_lists[span].flatten().cast(pa.int64()), token_bytes["id"])
        )
        decoded_chunks.append(pc.binary_join(to_list_array(tokens, lengths[span]), b""))
    return pa.concat_arrays(decoded_chunks)
