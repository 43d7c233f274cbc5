"""Vectorised helpers for processing Arrow batches of text on executors."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

RecordBatches = Iterator[pa.RecordBatch]

# Texts are processed this many bytes at a time to bound the size of intermediate arrays.
SLICE_BYTES = 2**20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Word boundaries for a batch of texts. Text `i` has the words `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func`, which returns one value per text, as an Arrow UDF. Nulls are treated as empty.

    Each call receives whole texts of similar length, totalling about `slice_bytes`.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes, kind="stable")
        results = [
            func(texts.take(order[chunk]))
            for chunk in slice_by_size(sizes[order], slice_bytes)
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    text_udf = arrow_udf(process_batch, schema).asNondeterministic()
    return text_udf(coalesce(make_valid_utf8(text), lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices that exceed `limit` by less than the size of their last item."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one element per segment of `values`."""
    byte_offsets = np.multiply(offsets, values.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_word_spans(word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values in `word_mask` that do not cross text boundaries."""
    in_word = np.append(word_mask, False)
    previous_in_word = np.append(False, word_mask)
    is_boundary = in_word != previous_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    return WordSpans(
        starts,
        np.flatnonzero(is_boundary & previous_in_word),
        np.searchsorted(starts, offsets),
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned integers into an order-dependent hash."""
    return splitmix64(first * _GOLDEN_GAMMA + second)


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading its bytes in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return combine_hashes(remaining_bytes.view(np.uint64), blocks)

    lengths = words.ends - words.starts
    hashes = hash_blocks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_ids,
        hash_blocks(
            words.starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
        ),
    )
    return hashes


def iter_sorted_groups(batches: RecordBatches) -> Iterator[tuple[object, list[tuple]]]:
    """Group batches sorted by their first column, yielding each key with its remaining columns."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for key, group in groupby(rows, itemgetter(0)):
        yield key, list(zip(*group))[1:]


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int = 4096
) -> RecordBatches:
    """Convert row tuples to Arrow record batches."""
    for _, group in groupby(
        enumerate(rows), lambda indexed_row: indexed_row[0] // batch_size
    ):
        yield pa.record_batch(
            [list(column) for column in zip(*(row for _, row in group))], schema
        )
