"""Build shingle sets from full texts, and compact signatures for set similarity joins.

A word is a run of any characters except ASCII whitespace, with A-Z lowercased. A shingle is stored
as the 64-bit hash of its words. A non-empty text shorter than one shingle yields a single shingle.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from candlewick.llm import arrays
from candlewick.llm.signature_tree import build_token_bitmap

SIGNATURE_SCHEMA = "content binary, size int, slack int, allowance int, prefix array<long>, bitmap binary"

# Shingles are counted in hash buckets, so the frequency table has a fixed size.
NUM_FREQUENCY_BUCKETS = 2**22
# A shingle is counted only if it occurs in at least this many distinct texts in a batch.
_MIN_BATCH_FREQUENCY = 3
_BITS_PER_SHINGLE = 3
# The prefix is extended by one shingle for every this many shingles in the set.
_SHINGLES_PER_WITNESS = 20
_TOKEN_BITS = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in `words` and the minimum Jaccard similarity (`threshold`) for a match."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        rational_threshold = Fraction(self.threshold).limit_denominator(10**6)
        if self.words < 1 or not 0 < rational_threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        object.__setattr__(self, "threshold", rational_threshold)


def build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    data, text_offsets = arrays.flatten_bytes(texts)
    words = arrays.find_word_spans(~arrays.is_ascii_whitespace(data), text_offsets)
    word_counts = np.diff(words.offsets)
    # Zero-pad after each text's words so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + length * np.arange(len(word_counts))
    word_hashes = np.zeros(
        len(words.starts) + length * (len(word_counts) + 1), np.uint64
    )
    word_hashes[arrays.ranges(starts, word_counts)] = arrays.hash_words(
        arrays.ascii_lower(data), words
    )
    shingles = word_hashes[:-length]
    for shift in range(1, length):
        shingles = arrays.combine_hashes(shingles, word_hashes[shift : shift - length])
    ends = starts + np.maximum(word_counts - length + 1, np.minimum(word_counts, 1))
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def count_common(length: int, batches: arrays.RecordBatches) -> arrays.RecordBatches:
    """Yield each frequent shingle's bucket (`slot`) and document frequency (`texts`) per batch.

    Input batches must have a `text` column.
    """
    for batch in batches:
        texts = batch["text"].drop_null().unique()
        chunks = arrays.slice_by_size(
            np.diff(arrays.flatten_bytes(texts)[1]), arrays.SLICE_BYTES
        )
        shingle_sets = [
            shingle_set
            for chunk in chunks
            for shingle_set in build_shingle_sets(texts[chunk], length)
        ]
        shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets])
        shingles.sort()
        lag = _MIN_BATCH_FREQUENCY - 1
        repeats = shingles[lag:][shingles[lag:] == shingles[:-lag]]
        frequent_shingles, counts = np.unique(repeats, return_counts=True)
        yield pa.record_batch(
            {"slot": _to_frequency_buckets(frequent_shingles), "texts": counts + lag}
        )


def _to_frequency_buckets(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (NUM_FREQUENCY_BUCKETS - 1)


def signatures(
    similarity: SimilarityConfig, commonness: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Compute a prefix-filtering signature for each text, following `SIGNATURE_SCHEMA`.

    `content` is a 128-bit hash of the shingle set. A matching set can lack at most `slack` of its
    shingles. With shingles globally ordered rarest first, the first k shared by two matching sets
    are therefore among the first `slack + k` of each. `prefix` is long enough that a set cannot
    match if more than `allowance` of its prefix shingles occur in no other set's prefix. The
    frequencies in `commonness` only determine the ordering and do not affect which sets match.
    """
    shingle_sets = build_shingle_sets(texts, similarity.words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
    threshold = similarity.threshold
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    slack = sizes - min_overlap
    prefix_lengths = np.minimum(slack + 1 + sizes // _SHINGLES_PER_WITNESS, sizes)
    allowance = prefix_lengths - (1 + min_overlap // _SHINGLES_PER_WITNESS)

    shingles = np.concatenate(shingle_sets)
    offsets = arrays.lengths_to_offsets(sizes)
    tokens = commonness[_to_frequency_buckets(shingles)].astype(np.int64) << _TOKEN_BITS
    tokens |= (shingles >> np.uint64(64 - _TOKEN_BITS)).view(np.int64)
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    prefixes = tokens[arrays.ranges(offsets[:-1], prefix_lengths)]
    columns = {
        "content": pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            pa.binary(),
        ),
        "size": pa.array(sizes, pa.int32()),
        "slack": pa.array(slack, pa.int32()),
        "allowance": pa.array(allowance, pa.int32()),
        "prefix": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(prefix_lengths), prefixes
        ),
        "bitmap": pa.array(
            [
                build_token_bitmap(shingle_set, _BITS_PER_SHINGLE).tobytes()
                for shingle_set in shingle_sets
            ]
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
