"""Per-document shingle (word n-gram) sets, ordered by document frequency across the corpus."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.blocks import (
    BLOCK_BYTES,
    to_list_array,
    mark_run_starts,
    join_through_buckets,
    lengths_to_offsets,
    iter_value_runs,
)

_SHINGLE_SET_SCHEMA = """id long, size long, fingerprint binary, rarest_count long, shared long, prefix array<long>,
    segments array<array<long>>"""
_TEXT_BYTES_PER_MESSAGE = 400


def build_shingle_sets(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    fragments: int,
    block_bytes: int | None = None,
) -> DataFrame:
    """Build a descriptor of the set of 64-bit shingle hashes for each (``id``, ``text``) row.

    - ``size`` and ``fingerprint``: the number of shingles and a 128-bit digest of the set.
    - ``rarest_count``: the document frequency of the set's rarest shingle.
    - ``shared``: the number of its shingles that also occur in other rows. Only these can contribute to an overlap.
    - ``prefix``: the shared shingles among its ``size - ceil(threshold * size) + 1`` rarest, rarest first.
      Any two sets that meet the threshold have a prefix shingle in common (prefix filtering).
    - ``segments``: all its shared shingles, partitioned into ``fragments`` equal-width hash ranges.

    A set with too few shared shingles to meet the threshold has an empty prefix and no segments.

    Shingles are counted using one bucket per two blocks. To keep block-to-bucket messages from shrinking to single
    shingles, block size grows with the square root of the corpus size unless ``block_bytes`` is given: 14 MB at 1 TB,
    140 MB at 100 TB.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    block_bytes = block_bytes or max(
        BLOCK_BYTES, math.isqrt(total_bytes * _TEXT_BYTES_PER_MESSAGE // 2)
    )
    count_shingles = partial(
        _count_block_shingles,
        width=width,
        buckets=math.ceil(total_bytes / (2 * block_bytes)),
    )
    build_descriptors = partial(
        _build_set_descriptors, width=width, threshold=threshold, fragments=fragments
    )
    return join_through_buckets(
        texts,
        block_bytes,
        count_shingles,
        _sum_counts,
        build_descriptors,
        StructType.fromDDL(_SHINGLE_SET_SCHEMA),
    )


def _count_block_shingles(
    block: pa.RecordBatch, width: int, buckets: int
) -> tuple[tuple, dict[int, tuple]]:
    """Count a block's shingles, keyed by their leading hash bits: the bits needed for the bucket index plus 32.

    The few shingles whose keys collide are counted together, consistently across documents. This can overestimate a
    frequency, which costs an extra comparison, but never underestimates it, which could miss a matching pair.
    """
    hashes, _, codes = _hash_shingles(block["text"], width)
    counts = np.bincount(codes, minlength=len(hashes)).astype(np.uint32)
    keys = (hashes >> np.uint64(32 - (buckets - 1).bit_length())).astype(np.int64)
    bucket_runs = iter_value_runs(_hash_range_index(hashes, buckets))
    return (block,), {
        bucket: (np.diff(keys[run], prepend=0), counts[run])
        for bucket, run in bucket_runs
    }


def _sum_counts(parcels: Iterator[tuple]) -> list[tuple]:
    key_deltas, counts = zip(*parcels)
    _, codes = np.unique(
        np.concatenate(list(map(np.cumsum, key_deltas))), return_inverse=True
    )
    totals = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
    return [
        (totals[block_codes],)
        for block_codes in np.split(
            codes, lengths_to_offsets(list(map(len, key_deltas)))[1:-1]
        )
    ]


def _build_set_descriptors(
    kept: tuple, replies: list[tuple], width: int, threshold: Fraction, fragments: int
) -> pa.Table:
    (block,) = kept
    hashes, row_indices, codes = _hash_shingles(block["text"], width)
    doc_freqs = np.concatenate(
        [np.empty(0, np.int64), *(totals for (totals,) in replies)]
    )[codes]
    shingles = hashes[codes]

    def count_per_row(selector: np.ndarray | slice) -> np.ndarray:
        return np.bincount(row_indices[selector], minlength=len(block))

    size = count_per_row(slice(None))
    shared = count_per_row(doc_freqs > 1)
    offsets = lengths_to_offsets(size)
    rarest_count = np.zeros(len(block), np.int64)
    rarest_count[size > 0] = np.minimum.reduceat(doc_freqs, offsets[:-1][size > 0])

    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    is_candidate = (shared >= min_overlap) & (size > 0)
    shared_indices = np.flatnonzero(is_candidate[row_indices] & (doc_freqs > 1))
    by_frequency = shared_indices[
        np.lexsort((doc_freqs[shared_indices], row_indices[shared_indices]))
    ]
    prefix_length = np.where(is_candidate, shared - min_overlap + 1, 0)
    in_prefix = (
        np.arange(len(shared_indices))
        < (lengths_to_offsets(count_per_row(shared_indices))[:-1] + prefix_length)[
            row_indices[shared_indices]
        ]
    )

    segment_ids = (np.cumsum(is_candidate) - 1)[
        row_indices[shared_indices]
    ] * fragments + _hash_range_index(shingles[shared_indices], fragments)
    segments = to_list_array(
        shingles[shared_indices].view(np.int64),
        np.bincount(segment_ids, minlength=is_candidate.sum() * fragments),
    )
    return pa.table(
        {
            "id": block["id"],
            "size": size,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            "rarest_count": rarest_count,
            "shared": shared,
            "prefix": to_list_array(
                shingles[by_frequency[in_prefix]].view(np.int64), prefix_length
            ),
            "segments": to_list_array(segments, is_candidate * fragments),
        }
    )


def _hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each hash to one of ``num_ranges`` equal-width ranges of the hash space."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)).astype(
        np.int64
    )


def _hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes, then the sorted distinct (row, hash index) pairs as two arrays."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    words_left = np.cumsum(np.bincount(row_indices))[row_indices] - np.arange(
        len(row_indices)
    )
    hashes = word_hashes
    for step in range(1, width):
        mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + np.roll(word_hashes, -step)
        hashes = np.where(words_left > step, mixed, hashes)
    is_shingle_start = (words_left >= width) | mark_run_starts(row_indices)

    distinct_hashes, codes = np.unique(hashes[is_shingle_start], return_inverse=True)
    pairs = np.sort(row_indices[is_shingle_start] << 32 | codes)
    pairs = pairs[mark_run_starts(pairs)]
    return distinct_hashes, pairs >> 32, pairs & 0xFFFFFFFF
