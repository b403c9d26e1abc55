"""Join every word or n-gram in a corpus with a value computed from all of its occurrences.

Shuffling one row per occurrence would move ten times the corpus size and skew tasks on frequent words. Instead,
documents are grouped into blocks, and occurrences are pre-aggregated within each block:

1. A block sends each of its *distinct* keys to that key's bucket, in one compressed request per bucket.
2. A bucket receives the requests of all blocks, covering every occurrence of its keys, and replies to each request.
3. The replies are joined with the block's local state, such as the key positions.

Each key is sent at most once per block, which keeps hot keys from causing skew.
"""

import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bucket addresses are non-negative; block addresses are negative.
_MESSAGE_SCHEMA = "recipient long, sender long, content binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"recipient": pa.int64(), "sender": pa.int64(), "content": pa.binary()}
)
_BYTES_PER_ROW = 64
_REPLY_BATCH_SIZE = 1024

# Target bytes of text per block; documents are never split. A task needs about 40 times this much memory.
BLOCK_BYTES = 4 * 2**20


def join_through_buckets(
    df: DataFrame,
    block_bytes: int,
    ask: Callable[[pa.RecordBatch], tuple[tuple, dict[int, tuple]]],
    reply: Callable[[Iterator[tuple]], Iterable[tuple]],
    finish: Callable[[tuple, list[tuple]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Run the three-step join on a DataFrame with a ``text`` column. Requests are tuples of arrays.

    ``ask(block)`` returns the block's local state and one request per bucket. ``reply(requests)`` yields one reply per
    request. ``finish(state, replies)`` receives the replies in bucket order and returns rows matching ``schema``.

    Blocks are built from sorted partitions and addressed by content hash, so a task retried after an executor
    failure produces the same requests.
    """

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(_split_into_blocks(batches, block_bytes)):
            state, requests = ask(block)
            pa.default_memory_pool().release_unused()
            state_bytes = _serialize(state)
            address = -1 - (
                xxhash.xxh3_64_intdigest(
                    state_bytes, TaskContext.get().partitionId() << 32 | block_index
                )
                >> 1
            )
            payloads = [state_bytes, *map(_serialize, requests.values())]
            yield pa.record_batch(
                [[address, *requests], [address] * len(payloads), payloads],
                _MESSAGE_ARROW_SCHEMA,
            )

    def handle_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def iter_requests() -> Iterator[tuple]:
            for batch in batches:
                senders.extend(batch["sender"].to_pylist())
                yield from map(_deserialize, batch["content"])

        bucket, senders = key[0].as_py(), deque()
        replies = map(_serialize, reply(iter_requests()) if bucket >= 0 else ())
        while chunk := list(islice(replies, _REPLY_BATCH_SIZE)):
            yield pa.record_batch(
                [[senders.popleft() for _ in chunk], [bucket] * len(chunk), chunk],
                _MESSAGE_ARROW_SCHEMA,
            )

    def join_replies(key, state_table, replies):
        if key[0].as_py() >= 0:
            return pa.table({})
        pa.default_memory_pool().release_unused()
        (state,) = map(_deserialize, state_table["content"])
        return finish(
            state, list(map(_deserialize, replies.sort_by("sender")["content"]))
        )

    # Both consumers of the messages reuse the same shuffle, as long as neither filters them first.
    sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns))
    grouped_messages = sorted_df.mapInArrow(send_requests, _MESSAGE_SCHEMA).groupBy(
        "recipient"
    )
    grouped_replies = grouped_messages.applyInArrow(
        handle_requests, _MESSAGE_SCHEMA
    ).groupBy("recipient")
    return grouped_messages.cogroup(grouped_replies).applyInArrow(join_replies, schema)


def iter_value_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values in a sorted array."""
    starts = np.flatnonzero(mark_run_starts(sorted_values)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sorted_values)]):
        yield int(sorted_values[start]), slice(start, end)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows, starting a new one whenever the cumulative size crosses a multiple of ``block_bytes``."""
    chunks, current_index, cumulative_bytes = [], 0, 0
    for batch in batches:
        offsets = cumulative_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        )
        cumulative_bytes = offsets[-1]
        for block_index, row_slice in iter_value_runs(offsets[:-1] // block_bytes):
            if block_index != current_index:
                yield pa.concat_batches(chunks)
                chunks, current_index = [], block_index
            chunks.append(batch[row_slice])
    if chunks:
        yield pa.concat_batches(chunks)


def _serialize(values: tuple) -> bytes:
    """Pickle and compress the values. NumPy arrays are byte-shuffled first, which makes integers compress far better."""

    def shuffle_bytes(value: Any) -> tuple[str | None, Any]:
        if not isinstance(value, np.ndarray):
            return None, value
        return (
            value.dtype.str,
            np.ascontiguousarray(value)
            .view(np.uint8)
            .reshape(-1, value.itemsize)
            .T.tobytes(),
        )

    return zstandard.compress(pickle.dumps([shuffle_bytes(value) for value in values]))


def _deserialize(content: pa.BinaryScalar) -> tuple:
    def unshuffle_bytes(dtype: str | None, value: Any) -> Any:
        if dtype is None:
            return value
        return (
            np.frombuffer(value, np.uint8)
            .reshape(np.dtype(dtype).itemsize, -1)
            .T.flatten()
            .view(dtype)
        )

    return tuple(
        unshuffle_bytes(*value)
        for value in pickle.loads(zstandard.decompress(content.as_py()))
    )
