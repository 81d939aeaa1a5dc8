"""Tokenize text with an existing byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from fieldledger.llm.arrays import lengths_to_offsets, ranges
from fieldledger.llm.words import (
    byte_class,
    to_string_array,
    in_byte_class,
    to_utf8_buffer,
)

# Pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN overflows the regex stack on a million consecutive whitespace characters, so long runs are encoded in parts.
_BLANKS = re.compile(r"\s\s\s+")
_LONGEST_BLANK = 1 << 17
_VISIBLE = byte_class(rb"[\x21-\x7E]")
_LEADS_TWO_BYTE_SIGN = byte_class(rb"[\xC3-\xDF]")


class Tokenizer:
    """BPE tokenizer backed by a tiktoken rank file. The ID after the highest rank is the end-of-text token.

    The file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, rank_file: str):
        self._lines = Path(rank_file).read_bytes()
        self.end_id = max(map(int, self._lines.split()[1::2])) + 1
        self.id_type = np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_lines", "end_id", "id_type")}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        fields = self._lines.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def encoding(self):
        from tiktoken import Encoding

        return Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text token counts, with ``end_id`` appended to each text.

        Null texts are treated as empty. No token crosses the boundary between a visible character and a following
        space, so texts are split there and each distinct chunk is encoded once. This gives the same IDs as
        encoding whole texts.
        """
        data, text_offsets = to_utf8_buffer(texts)
        space_positions = np.flatnonzero(data[1:] == ord(" ")) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions[_follows_non_whitespace(data, space_positions)]] = (
            is_boundary[text_offsets]
        ) = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_string_array(data, chunk_offsets).dictionary_encode()
        ids, starts, lengths = self._encode_each(chunks.dictionary)

        indices = chunks.indices.to_numpy()
        token_offsets = lengths_to_offsets(lengths[indices])[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return (
            np.insert(
                ids[ranges(starts[indices], lengths[indices])],
                token_offsets[1:],
                self.end_id,
            ),
            np.diff(token_offsets) + 1,
        )

    def _encode_each(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token IDs and each chunk's start and length within them.

        Chunks that can be concatenated without BPE merges across their boundaries are encoded in one call.
        """
        data, offsets = to_utf8_buffer(chunks)
        is_batchable = (data[offsets[:-1]] == ord(" ")) & _follows_non_whitespace(
            data, offsets[1:]
        )
        parts = [
            to_utf8_buffer(chunks.filter(is_batchable))[0].tobytes(),
            *chunks.filter(~is_batchable).cast(pa.large_binary()).to_pylist(),
        ]
        ids = np.concatenate([self._encode_bytes(part) for part in parts]).astype(
            self.id_type
        )

        order = np.argsort(~is_batchable, kind="stable")
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(np.diff(offsets)[order]),
        )
        starts, lengths = np.empty((2, len(chunks)), np.int64)
        starts[order], lengths[order] = token_offsets[:-1], np.diff(token_offsets)
        return ids, starts, lengths

    def _encode_bytes(self, data: bytes) -> np.ndarray:
        text = data.decode()
        split_points = [
            pos
            for match in _BLANKS.finditer(text)
            for pos in range(*match.span(), _LONGEST_BLANK)[1:]
        ]
        parts = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        return np.concatenate(
            [
                self.encoding.encode_to_numpy(part, disallowed_special=())
                for part in parts
            ]
        )


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is guaranteed not to be whitespace."""
    return in_byte_class(data[positions - 1], _VISIBLE) | in_byte_class(
        data[(positions - 2).clip(0)], _LEADS_TWO_BYTE_SIGN
    )
