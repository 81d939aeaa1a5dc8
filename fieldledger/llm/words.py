"""Vectorized word splitting and hashing for batches of text, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_weight,
    ranges,
    mix64,
    hash_with_tags,
)

# Approximate text size of each input batch, which bounds task memory.
BATCH_BYTES = 2 << 20
# Sub-batch size, chosen so that the working arrays fit in the CPU cache.
STEP_BYTES = 256 << 10


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table flagging the bytes that match a single-character pattern."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of text. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def in_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


class Words:
    """Word spans for a batch of texts, indexed across the batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    A word is a maximal run of bytes in the byte class ``word_bytes``. ``fold`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, fold: bool = False
    ):
        self.data, text_offsets = to_utf8_buffer(
            pc.ascii_lower(texts) if fold else texts
        )
        in_word = in_byte_class(self.data, word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.owners = lengths_to_parent_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to positions within their texts."""
        return indices - self.bounds[self.owners[indices]]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as Arrow strings."""
        gaps_and_words = to_string_array(
            self.data, np.append(0, np.column_stack((self.starts, self.ends)))
        )
        return gaps_and_words.take(
            2 * (np.arange(len(self)) if indices is None else indices) + 1
        )

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated strings, with ``counts[i]`` words in string ``i``."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), self.strings(indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = hash_with_tags(
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths,
        )

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * ranges(1, n_extra_blocks)
        extra_blocks = (
            blocks[self.starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(hash_with_tags(mix64(extra_blocks), block_offsets)),
        )
        return mix64(hashes)

    def gram_hashes(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of the text."""
        # Zero-pad each text so that n-grams don't cross text boundaries.
        padded_indices = np.arange(len(self)) + self.owners * (ngram_size - 1)
        padded = np.zeros(
            len(self) + (len(self.counts) + 1) * (ngram_size - 1), np.uint64
        )
        padded[padded_indices] = hashes
        ngrams = padded[: len(padded) - ngram_size + 1].copy()
        for offset in range(1, ngram_size):
            ngrams *= GOLDEN_GAMMA
            ngrams += padded[offset : offset + len(ngrams)]
        return mix64(ngrams[padded_indices])
