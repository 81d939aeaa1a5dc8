"""Pack tokenised documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than a sequence are split, into full sequences and a remainder, and no tokens are dropped. Each
task packs its own partition in pools of a bounded number of tokens, so packing needs no shuffle and has no key skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from fieldledger.llm.corpus import prepare_for_arrow
from fieldledger.llm.tokens import Tokenizer
from fieldledger.llm.words import BATCH_BYTES, split_batches, to_utf8_buffer
from fieldledger.sources.scratch import resolve_output_folder

POOL_TOKENS = 8_000_000
_OUTPUT_BATCH_TOKENS = 1 << 19
_SEQUENCES_SCHEMA = (
    "shard int, sequence long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: long, offset: long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of ``length`` token ids, one per row, keyed by ``shard`` and ``sequence``.

    ``input_ids`` holds little-endian integers of the tokenizer's ``id_type``. Every document ends with the tokenizer's
    ``end_id``, which also pads the row after ``n_tokens``. ``cu_seqlens`` holds the segment boundaries from 0 to
    ``n_tokens``, and ``segments`` holds each segment's document id and starting token offset in that document.
    ``position_ids``, of type ``position_dtype(length)``, restart at 0 for each segment and are 0 in the padding.

    Null and empty texts are skipped. All other rows are packed, including duplicates, and null ids stay null. Invalid
    UTF-8 bytes are replaced with U+FFFD. Other columns are ignored, and empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("A sequence needs room for a token")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        n_emitted = 0
        for pool in _iter_token_pools(batches, tokenizer, pool_tokens):
            for columns in _pack_pool(*pool, length, tokenizer.end_id):
                seq_ids = n_emitted + np.arange(len(columns["n_tokens"]))
                yield pa.record_batch(
                    {
                        "shard": np.full(len(seq_ids), shard, np.int32),
                        "sequence": seq_ids,
                        **columns,
                    }
                )
                n_emitted += len(seq_ids)

    texts = docs.where("text != ''").select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return prepare_for_arrow(texts).mapInArrow(pack_partition, _SEQUENCES_SCHEMA)


def write_sequences(sequences: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write one Parquet file per shard to an unused path, and return the rows read back from it."""
    return resolve_output_folder(sequences.sparkSession, out_dir).write(sequences)


def position_dtype(length: int) -> np.dtype:
    return np.dtype("<u2" if length <= 2**16 else "<u4")


def to_matrix(rows: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode a shard's ``input_ids`` or ``position_ids`` into a matrix with one sequence per row, for data loaders."""
    data, _ = to_utf8_buffer(
        pa.chunked_array(
            rows if isinstance(rows, pa.ChunkedArray) else [rows]
        ).combine_chunks()
    )
    return data.view(
        f"<u{len(data) // (len(rows) * length) if len(rows) else 2}"
    ).reshape(len(rows), length)


class _OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a max segment tree."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, seq_id: int, capacity: int) -> None:
        if capacity:
            self._with_room.setdefault(capacity, []).append(seq_id)
            self._set(capacity, capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` tokens and return its id and remaining capacity, or None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        seq_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return seq_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return the sequence id assigned to each segment. Segments are placed largest first, with ties in input order."""
    open_sequences = _OpenSequences(length)
    n_sequences = 0
    seq_ids = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        seq_id, capacity = open_sequences.take_tightest(size) or (n_sequences, length)
        open_sequences.add(seq_id, capacity - size)
        seq_ids[segment], n_sequences = seq_id, max(n_sequences, seq_id + 1)
    return seq_ids


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, pool_tokens: int
) -> Iterator[tuple]:
    """Yield document ids, concatenated tokens and per-document token counts in pools of about ``pool_tokens``."""
    batches = split_batches(batches, limit=BATCH_BYTES)
    encoded = ((batch["doc_id"], *tokenizer.encode(batch["text"])) for batch in batches)
    for first_batch in encoded:
        pool = [first_batch]
        n_tokens = len(first_batch[1])
        while n_tokens < pool_tokens and (next_batch := next(encoded, None)):
            pool.append(next_batch)
            n_tokens += len(next_batch[1])
        doc_ids, tokens, counts = zip(*pool)
        yield pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(counts)


def _pack_pool(
    doc_ids: pa.Array, tokens: np.ndarray, counts: np.ndarray, length: int, pad_id: int
) -> Iterator[dict]:
    """Pack one pool into sequences and yield their columns in batches of about ``_OUTPUT_BATCH_TOKENS`` tokens."""
    segments_per_doc = -(-counts // length)
    doc_idx = lengths_to_parent_indices(segments_per_doc)
    offsets = length * ranges(0, segments_per_doc)
    sizes = np.minimum(counts[doc_idx] - offsets, length)
    starts = lengths_to_offsets(counts)[doc_idx] + offsets
    seq_ids = best_fit_decreasing(sizes, length)
    order = np.argsort(seq_ids, kind="stable")

    batch_size = -(-_OUTPUT_BATCH_TOKENS // length)
    for segments in np.split(
        order,
        np.searchsorted(
            seq_ids[order], np.arange(batch_size, seq_ids.max() + 1, batch_size)
        ),
    ):
        rows = seq_ids[segments] % batch_size
        n_tokens = np.bincount(rows, sizes[segments]).astype(np.int32)
        n_segments = np.bincount(rows)
        ends_in_row = np.cumsum(sizes[segments]) - lengths_to_offsets(n_tokens)[rows]
        cu_seqlens = np.insert(
            ends_in_row, lengths_to_offsets(n_segments)[:-1], 0
        ).astype(np.int32)
        yield {
            "n_tokens": n_tokens,
            "input_ids": _pad_rows(
                tokens[ranges(starts[segments], sizes[segments])],
                n_tokens,
                length,
                pad_id,
            ),
            "position_ids": _pad_rows(
                ranges(0, sizes[segments]).astype(position_dtype(length)),
                n_tokens,
                length,
                0,
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                lengths_to_offsets(n_segments + 1).astype(np.int32), cu_seqlens
            ),
            "segments": to_list_array(
                rows,
                len(n_tokens),
                doc_id=doc_ids.take(doc_idx[segments]),
                offset=offsets[segments],
            ),
        }


def _pad_rows(
    values: np.ndarray, counts: np.ndarray, length: int, pad_value: int
) -> pa.Array:
    """Split ``values`` into rows of ``counts`` elements, right-pad each to ``length`` and return a binary array."""
    matrix = np.full((len(counts), length), pad_value, values.dtype)
    matrix[np.arange(length) < counts[:, None]] = values
    rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(counts), [None, pa.py_buffer(matrix)]
    )
    return rows.cast(pa.binary())
