"""Byte-level BPE from a tiktoken rank file. Each distinct word is encoded once per batch."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from candlewick.llm import arrays

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex that the vocabulary expects to be applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine overflows its stack on very long whitespace runs, so longer words are chunked.
MAX_WORD_CHARS = 2**16
_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Tokenizer:
    """Holds a rank file's contents. It is serialized to tasks, so they need no file access."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load the rank file at `path`, defaulting to `DEFAULT_RANK_FILE` in $TOKENIZER_DIR."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    @cached_property
    def end_of_text(self) -> int:
        """The end-of-text token id, one past the highest id in the vocabulary."""
        return max(map(int, self.ranks.split()[1::2])) + 1

    @property
    def dtype(self) -> str:
        return "<u2" if self.end_of_text < 2**16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        fields = self.ranks.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(
        self, batches: arrays.RecordBatches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Replace the non-null `text` column with `tokens`: its ids followed by `end_of_text`.

        Yields each batch together with its per-row token counts.
        """
        encoding = None
        for batch in batches:
            encoding = encoding or self.encoding()
            for row_slice in arrays.slice_by_size(
                np.diff(arrays.flatten_bytes(batch["text"])[1]), _SLICE_BYTES
            ):
                token_ids, offsets = self._encode_texts(
                    encoding, batch["text"][row_slice]
                )
                tokens = arrays.to_binary_array(token_ids, offsets).cast(pa.binary())
                other_columns = batch[row_slice].drop_columns("text")
                yield other_columns.append_column("tokens", tokens), np.diff(offsets)

    def _encode_texts(
        self, encoding: tiktoken.Encoding, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        encoded = [
            (
                encoding.encode_ordinary(word)
                if len(word) <= MAX_WORD_CHARS
                else _encode_in_chunks(encoding, word)
            )
            for word in words.dictionary.view(pa.large_string()).to_numpy(
                zero_copy_only=False
            )
        ]
        token_lookup = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)),
            np.fromiter(chain.from_iterable(encoded), self.dtype),
        )
        word_tokens = token_lookup.take(words.indices)
        offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        token_ids = np.insert(
            word_tokens.values.to_numpy(), offsets[1:], self.end_of_text
        )
        return token_ids, offsets + np.arange(len(offsets))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where `SPLIT_PATTERN` always splits: a space or LF after non-whitespace.

    Only visible ASCII and characters from U+00C0 to U+07FF are treated as non-whitespace.
    """
    ends_non_space = (data > 0x20) & (data < 0x7F)
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_in_chunks(encoding: tiktoken.Encoding, word: str) -> list[int]:
    starts = range(0, len(word), MAX_WORD_CHARS)
    chunks = (word[start : start + MAX_WORD_CHARS] for start in starts)
    return list(chain.from_iterable(map(encoding.encode_ordinary, chunks)))
