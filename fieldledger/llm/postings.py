"""Join documents on hashed keys, such as shingles or anchors, without materializing the pairs that share a key.

A posting is one occurrence of a key. There are about as many postings as words, so they are shuffled packed into one
row per batch and bucket, and only those whose key occurs in multiple documents are returned as rows. When there are
too many buckets for a batch to pack efficiently, the shuffle runs in two stages: by bucket range, then by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.arrays import find_equal_runs, find_in_sorted, mix64
from fieldledger.llm.words import BATCH_BYTES, split_batches, to_utf8_buffer
from fieldledger.sources.scratch import materialize

BUCKET_POSTINGS = 1_000_000
# Maximum number of packed rows per batch of texts, which leaves a few dozen postings in each row.
FAN_OUT = 8_192
# Above this many buckets, each task processes several buckets sequentially.
MAX_TASKS = 200_000
# A key is hot if it accounts for over 1/MAX_HOT_KEYS of all postings, which bounds the number of hot keys.
MAX_HOT_KEYS = 500_000
# Minimum occurrences within a batch to count towards hot key detection. Affects load balancing, never results.
_MIN_TRACKED_REPEATS = 3
_KEY_STATS_SCHEMA = "n_postings long, first_doc long, first_position int"
_SHARED_SCHEMA = f"doc_id long, position int, {_KEY_STATS_SCHEMA}, hot boolean"
_PACKED_SCHEMA = "bucket int, key binary, gap binary, doc_id binary, position binary"
# Document ids are delta-encoded as one-byte gaps. This escape value marks an id that is stored in full instead.
_GAP_ESCAPE = 255


class Postings(NamedTuple):
    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    def take(self, selection: np.ndarray) -> Postings:
        return Postings(*(values[selection] for values in self))


_COLUMN_DTYPES = {
    "key": np.int64,
    "gap": np.uint8,
    "doc_id": np.int64,
    "position": np.int32,
}
Extractor = Callable[[pa.RecordBatch], Postings]


def find_shared_postings(
    texts: DataFrame,
    extractor: Extractor,
    bucket_postings: int = BUCKET_POSTINGS,
    condense: Callable[[pa.Table], pa.Table] = lambda table: table,
    schema: str = _SHARED_SCHEMA,
) -> DataFrame:
    """Return ``(doc_id, position, n_postings, first_doc, first_position, hot)`` per posting of a shared or hot key.

    All postings of a key get the same count and first posting. Hot keys are salted by document id and get these
    statistics from a broadcast variable. For a hot key, the count is a lower bound and the first posting is an
    early occurrence, but not necessarily the earliest.

    ``condense`` can pre-aggregate each bucket's rows within the task; ``schema`` describes its output.
    """
    total_postings, hot_keys, hot_stats = _find_hot_keys(texts, extractor)
    n_buckets = max(
        -(-total_postings // bucket_postings),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    hot_broadcast = texts.sparkSession.sparkContext.broadcast((hot_keys, hot_stats))
    range_width = -(-n_buckets // FAN_OUT)

    def assign_buckets(postings: Postings) -> np.ndarray:
        salt = np.where(
            find_in_sorted(hot_broadcast.value[0], postings.key) >= 0,
            postings.doc_id,
            0,
        )
        return mix64((postings.key + salt).view(np.uint64)).view(np.int64) % n_buckets

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_postings(postings, assign_buckets(postings) // range_width)
            for postings in _extract_per_batch(batches, extractor)
        )

    def repack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_postings(postings, assign_buckets(postings))
            for postings in map(_unpack_postings, map(pa.table, batches))
        )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return condense(
            _build_shared_table(_unpack_postings(bucket), *hot_broadcast.value)
        )

    packed = texts.mapInArrow(pack_by_range, _PACKED_SCHEMA)
    if range_width > 1:
        packed = _repartition_by_bucket_range(packed, range_width).mapInArrow(
            repack_by_bucket, _PACKED_SCHEMA
        )
    buckets = packed.repartitionById(min(n_buckets, MAX_TASKS), "bucket").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(process_bucket, schema)


def _repartition_by_bucket_range(packed: DataFrame, range_width: int) -> DataFrame:
    """Distribute each bucket range across a few dedicated partitions.

    The target partition is derived from the source partition id, so a retried task routes its postings identically.
    """
    tasks_per_range = min(range_width, MAX_TASKS // FAN_OUT)
    routed = packed.withColumn(
        "task",
        F.col("bucket") * tasks_per_range + F.spark_partition_id() % tasks_per_range,
    )
    return routed.repartitionById(FAN_OUT * tasks_per_range, "task").drop("task")


def _extract_per_batch(
    batches: Iterator[pa.RecordBatch], extractor: Extractor
) -> Iterator[Postings]:
    for batch in split_batches(batches, limit=BATCH_BYTES):
        yield Postings(
            *map(np.concatenate, zip(*map(extractor, split_batches([batch]))))
        )


def _find_hot_keys(
    texts: DataFrame, extractor: Extractor
) -> tuple[int, np.ndarray, dict[str, np.ndarray]]:
    """Return the total posting count, the hot keys in ascending order, and their statistics."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in _extract_per_batch(batches, extractor):
            repeated, starts, key_stats = _group_by_key(postings, np.empty(0, np.int64))
            batch_stats = pa.record_batch({"key": repeated.key[starts], **key_stats})
            yield batch_stats.filter(key_stats["n_postings"] >= _MIN_TRACKED_REPEATS)
            yield pa.RecordBatch.from_pylist(
                [{"n_postings": len(postings.key)}], batch_stats.schema
            )

    batch_stats = materialize(
        texts.mapInArrow(compute_batch_stats, f"key long, {_KEY_STATS_SCHEMA}")
    )
    total_postings = (
        batch_stats.where("key IS NULL").agg(F.sum("n_postings")).first()[0] or 0
    )
    first_posting = F.min(F.struct("first_doc", "first_position")).alias("first")
    key_totals = (
        batch_stats.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.sum("n_postings").alias("n_postings"), first_posting)
    )
    hot_stats = key_totals.where(
        F.col("n_postings") > total_postings // MAX_HOT_KEYS
    ).select("key", "n_postings", "first.*")
    table = hot_stats.toArrow().sort_by("key")
    return (
        total_postings,
        table["key"].to_numpy(),
        {name: table[name].to_numpy() for name in table.column_names[1:]},
    )


def _group_by_key(
    postings: Postings, hot_keys: np.ndarray
) -> tuple[Postings, np.ndarray, dict[str, np.ndarray]]:
    """Return postings of repeated and hot keys sorted by key, with each key's start offset, count and first posting."""
    order = np.argsort(postings.key)
    keys = postings.key[order]
    keep_mask = np.zeros(len(order), bool)
    keep_mask[1:] = keys[1:] == keys[:-1]
    keep_mask[:-1] |= keep_mask[1:]
    hot_indices = find_in_sorted(keys, hot_keys)
    keep_mask[hot_indices[hot_indices >= 0]] = True
    postings = postings.take(order[keep_mask])
    starts, counts = find_equal_runs(postings.key)
    first_doc = np.minimum.reduceat(postings.doc_id, starts)
    in_first_doc = postings.doc_id == np.repeat(first_doc, counts)
    first_position = np.minimum.reduceat(
        np.where(in_first_doc, postings.position, np.iinfo(np.int32).max), starts
    )
    return (
        postings,
        starts,
        {
            "n_postings": counts,
            "first_doc": first_doc,
            "first_position": first_position,
        },
    )


def _pack_postings(postings: Postings, buckets: np.ndarray) -> pa.RecordBatch:
    # A stable sort preserves document order, which keeps the gaps between ids small.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, _ = find_equal_runs(buckets[order])
    postings = postings.take(order)
    gaps = np.minimum(
        np.diff(postings.doc_id, prepend=0).view(np.uint64), _GAP_ESCAPE
    ).astype(np.uint8)
    gaps[starts] = _GAP_ESCAPE
    escape_indices = np.flatnonzero(gaps == _GAP_ESCAPE)
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "key": _split_to_binary(postings.key, starts),
            "gap": _split_to_binary(gaps, starts),
            "doc_id": _split_to_binary(
                postings.doc_id[escape_indices], np.searchsorted(escape_indices, starts)
            ),
            "position": _split_to_binary(postings.position, starts),
        }
    )


def _split_to_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and return the raw bytes of each slice as an Arrow binary array."""
    byte_offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_postings(rows: pa.Table) -> Postings:
    keys, gaps, full_ids, positions = (
        to_utf8_buffer(rows[name].combine_chunks())[0].view(dtype)
        for name, dtype in _COLUMN_DTYPES.items()
    )
    escape_indices = np.flatnonzero(gaps == _GAP_ESCAPE)
    gap_sums = np.cumsum(gaps, dtype=np.int64)
    offsets = np.repeat(
        full_ids - gap_sums[escape_indices], np.diff(escape_indices, append=len(gaps))
    )
    return Postings(keys, gap_sums + offsets, positions)


def _build_shared_table(
    postings: Postings, hot_keys: np.ndarray, hot_stats: dict[str, np.ndarray]
) -> pa.Table:
    postings, starts, key_stats = _group_by_key(postings, hot_keys)
    counts = key_stats["n_postings"].copy()
    hot_indices = find_in_sorted(hot_keys, postings.key[starts])
    is_hot = hot_indices >= 0
    keep_mask = is_hot | (
        np.maximum.reduceat(postings.doc_id, starts) != key_stats["first_doc"]
    )
    for name, values in key_stats.items():
        values[is_hot] = hot_stats[name][hot_indices[is_hot]]
    postings = postings.take(np.repeat(keep_mask, counts))
    stat_columns = {
        name: np.repeat(values[keep_mask], counts[keep_mask])
        for name, values in (key_stats | {"hot": is_hot}).items()
    }
    return pa.table(
        {"doc_id": postings.doc_id, "position": postings.position, **stat_columns}
    )
