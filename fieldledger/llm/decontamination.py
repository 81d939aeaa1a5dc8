"""Detect benchmark text in a training corpus with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards, builds a suffix array for one shard at a time and binary-searches it for
every suffix of every benchmark item. The search never shuffles document text. The benchmark is split into parts by
size and broadcast, and each part requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, compared by 64-bit hash.
Null text has no words. Documents with a null id are dropped and the rest are deduplicated by id, keeping the text that
sorts last. Items with the same id are all searched and reported once. Items with a null id count towards matched words
but are omitted from ``item_ids``. Other columns are ignored, and an empty benchmark produces no matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.arrays import (
    count_matching_elements,
    to_list_array,
    slice_by_weight,
    ranges,
)
from fieldledger.llm.corpus import select_texts_by_id, deduplicate_by_id, anti_join_ids
from fieldledger.llm.suffix_array import SuffixArray
from fieldledger.llm.words import BATCH_BYTES, LETTER_OR_DIGIT, Words, split_batches
from fieldledger.sources.scratch import materialize

BENCHMARK_PART_BYTES = 8 << 20

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
# Matches are sorted by start position, so a single pass computes the length of their union.
_MATCHED_WORD_COUNT_SQL = """aggregate(matches, struct(0L AS hit, 0L AS reached), (sweep, found) -> struct(
    sweep.hit + greatest(found.start + found.length - greatest(found.start, sweep.reached), 0) AS hit,
    greatest(sweep.reached, found.start + found.length) AS reached), sweep -> sweep.hit)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated, matches)`` for every document.

    ``matches`` holds each maximal exact match of at least ``ngram_size`` words, or of an entire shorter item, with
    zero-based word offsets. ``n_hit`` counts the matched words, and ``item_ids`` lists the items as sorted strings.
    A document is contaminated if it has a match and at least ``min_percent`` percent of its words are matched.
    """

    def find_matches(shard: _ShardIndex) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "n_words": shard.n_words,
                "matches": shard.matches(ngram_size),
            }
        )

    parts = _search_shards(
        docs,
        benchmark,
        find_matches,
        f"doc_id long, n_words long, matches {_MATCHES_SCHEMA}",
        part_bytes,
    )
    result = reduce(DataFrame.union, parts)
    if len(parts) > 1:
        result = result.groupBy("doc_id", "n_words").agg(
            F.flatten(F.collect_list("matches")).alias("matches")
        )
    result = result.withColumn("matches", F.sort_array("matches")).withColumn(
        "n_hit", F.expr(_MATCHED_WORD_COUNT_SQL)
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        item_ids.alias("item_ids"),
        is_contaminated.alias("contaminated"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, ngram_size, min_percent)
        .where("contaminated")
        .select("doc_id")
    )
    return anti_join_ids(deduplicate_by_id(docs), materialize(contaminated_ids))


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = BENCHMARK_PART_BYTES
) -> DataFrame:
    """Return ``(item_id, length, item_start, doc_id, start)`` for each item's longest exact match in the corpus.

    If there are ties, only one location is returned. Items that share no words with the corpus are omitted.
    """
    schema = "item_id string, length long, item_start long, doc_id long, start long"
    matches = reduce(
        DataFrame.union,
        _search_shards(
            docs, benchmark, _ShardIndex.longest_per_item, schema, part_bytes
        ),
    )
    longest_match = F.max(F.struct("length", "item_start", "doc_id", "start"))
    return (
        matches.groupBy("item_id")
        .agg(longest_match.alias("best"))
        .select("item_id", "best.*")
    )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable[[_ShardIndex], pa.RecordBatch],
    schema: str,
    part_bytes: int,
) -> list[DataFrame]:
    """Apply ``search_fn`` to every shard, returning one DataFrame per benchmark part."""
    texts = select_texts_by_id(docs)
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where(F.col("text") != "")
        .distinct()
    )
    n_parts = (
        items.agg(F.ceil(F.sum(F.octet_length("text")) / part_bytes)).first()[0] or 1
    )

    def search_part(part_index: int) -> DataFrame:
        part_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part_index
        ).toArrow()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(part_items)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, item_texts = (
                column.combine_chunks() for column in broadcast_items.value.columns
            )
            item_words = Words(item_texts, LETTER_OR_DIGIT, fold=True)
            item_hashes = item_words.hashes()
            for batch in split_batches(batches, limit=BATCH_BYTES):
                yield search_fn(_ShardIndex(batch, item_ids, item_words, item_hashes))

        return texts.mapInArrow(search_batches, schema)

    return [search_part(part_index) for part_index in range(n_parts)]


class _ShardIndex:
    """A suffix array over one shard of documents, with the benchmark items to look up in it."""

    def __init__(
        self,
        docs: pa.RecordBatch,
        item_ids: pa.Array,
        item_words: Words,
        item_hashes: np.ndarray,
    ):
        doc_words = Words(docs["text"], LETTER_OR_DIGIT, fold=True)
        self.doc_ids = docs["doc_id"]
        self.n_words = doc_words.counts
        self.item_ids = item_ids
        self.items = item_words
        self.index = SuffixArray(doc_words.hashes(), doc_words.bounds)
        self.query = self.index.encode(item_hashes)
        self.room = item_words.remaining()

    def longest_per_item(self) -> pa.RecordBatch:
        lengths, positions = self.index.longest_prefixes(
            self.query, np.arange(len(self.items)), self.room
        )
        best_probes = np.lexsort((-lengths, self.items.owners))[
            self.items.bounds[:-1][self.items.counts > 0]
        ]
        best_probes = best_probes[lengths[best_probes] > 0]
        doc_indices, starts = self.index.locate(positions[best_probes])
        return pa.record_batch(
            {
                "item_id": self.item_ids.take(self.items.owners[best_probes]),
                "length": lengths[best_probes],
                "item_start": self.items.positions(best_probes),
                "doc_id": self.doc_ids.take(doc_indices),
                "start": starts,
            }
        )

    def matches(self, ngram_size: int) -> pa.Array:
        """Return each document's maximal matches of at least ``ngram_size`` words, or of an entire shorter item."""
        probes, suffixes = np.concatenate(
            [np.empty((2, 0), np.int64), *self._match_starts(ngram_size)], axis=1
        )
        text_order = np.argsort(suffixes)
        probes = probes[text_order]
        suffixes = suffixes[text_order]
        doc_indices, starts = self.index.locate(suffixes)
        return to_list_array(
            doc_indices,
            len(self.doc_ids),
            start=starts,
            length=count_matching_elements(
                self.index.symbols, suffixes, self.query, probes, self.room[probes]
            ),
            item_id=self.item_ids.take(self.items.owners[probes]),
            item_start=self.items.positions(probes),
        )

    def _match_starts(self, ngram_size: int) -> Iterator[np.ndarray]:
        """Yield (item suffix, document suffix) pairs that start with the same n-gram and cannot be extended left."""
        min_lengths = np.minimum(self.items.counts, ngram_size)[self.items.owners]
        # Comparing one n-gram is enough here: each match is later extended to its full length once, from its start.
        lengths, _ = self.index.longest_prefixes(
            self.query, np.arange(len(self.items)), np.minimum(self.room, ngram_size)
        )
        matched = np.flatnonzero(lengths >= min_lengths)
        low, high = (
            self.index.bisect(self.query, matched, min_lengths[matched], right)
            for right in (False, True)
        )
        for chunk in slice_by_weight(high - low, len(self.index.order)):
            counts = high[chunk] - low[chunk]
            probes = np.repeat(matched[chunk], counts)
            suffixes = self.index.order[ranges(low[chunk], counts)]
            previous_differs = (
                self.query[probes - 1] != self.index.symbols[suffixes - 1]
            )
            is_start = (self.items.positions(probes) == 0) | previous_differs
            yield np.stack((probes[is_start], suffixes[is_start]))
