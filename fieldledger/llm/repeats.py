"""Remove passages duplicated from earlier documents, using seed-and-extend matching.

1. *Winnow*: in each window of ``min_words`` words, select the n-gram of ``anchor_words`` words with the smallest hash
   as the anchor (Schleimer, Wilkerson and Aiken, 2003). Equal windows get equal anchors, so every repeat has one.
2. *Seed*: join documents on their anchors. Each occurrence is paired only with the anchor's first occurrence, so
   the cost stays linear even for a passage that appears in a third of the corpus.
3. *Extend*: extend each seed word by word in both directions. Keep matches of at least ``min_words`` words, and
   merge overlapping or adjacent matches into maximal repeats.
4. *Reseed*: a window that differs from its anchor's first occurrence may still match another earlier window.
   Join these few unresolved windows on their full content, which makes the result exact.

Texts are shuffled only once, into buckets by id. Excerpt requests, seeds and spans are then shuffled to those buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.arrays import (
    count_matching_elements,
    to_list_array,
    covered,
    list_lengths,
    lengths_to_parent_indices,
    ranges,
)
from fieldledger.llm.corpus import select_texts_by_id
from fieldledger.llm.postings import Postings, find_shared_postings
from fieldledger.llm.words import Words, split_batches
from fieldledger.operators.joins import attach
from fieldledger.sources.scratch import materialize, materialize_bucketed

# Chunk size in words. Each source chunk that contains an anchor yields one excerpt of the surrounding words.
EXCERPT_WORDS = 64
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 7
) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, repeats, text)`` with duplicate passages removed from each text.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in an input document with a
    smaller id. ``repeats`` lists the maximal removed spans as zero-based, end-exclusive word positions, and ``text``
    joins the remaining words with single spaces. Words are split on ASCII whitespace and compared case-sensitively
    by 64-bit hash. ``anchor_words`` only affects performance.

    Repeats within a single document are kept. Null text has no words. Rows with a null id are dropped, duplicate ids
    keep the text that sorts last, other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError(
            "An anchor needs at least one word and at most as many as the shortest repeat"
        )
    texts = select_texts_by_id(docs)
    matcher = _RepeatMatcher(min_words, anchor_words)
    seeds = _find_seeds(texts, matcher)
    texts = materialize_bucketed(texts, "doc_id")
    extended_schema = f"doc_id long, matches {_SPANS_SCHEMA}, unsettled array<struct<key: long, start: long>>"
    texts_with_seeds = _join_to_texts(texts, _with_excerpts(texts, seeds, matcher))
    extended = materialize(texts_with_seeds.mapInArrow(matcher.extend, extended_schema))

    spans = extended.select("doc_id", F.inline("matches")).union(
        _find_repeated_windows(extended, min_words)
    )
    spans = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    output_schema = f"doc_id long, n_words long, n_removed long, repeats {_SPANS_SCHEMA}, text string"
    return _join_to_texts(texts, spans, "left").mapInArrow(_remove_spans, output_schema)


def _join_to_texts(
    texts: DataFrame, lists_by_doc: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join per-document lists to the bucketed texts. Both grow with the corpus, so neither is broadcast."""
    return texts.join(lists_by_doc.hint("merge"), "doc_id", how)


def _find_seeds(texts: DataFrame, matcher: _RepeatMatcher) -> DataFrame:
    """Return ``(doc_id, first_doc, stretch, seeds)``: a document's anchors grouped by the chunk they first occur in."""
    # A hot anchor's reported first occurrence is approximate and may itself be a repeat.
    candidates = find_shared_postings(texts, matcher.anchors).where(
        "hot OR doc_id != first_doc OR position != first_position"
    )
    chunk_id = F.floor(F.col("first_position") / EXCERPT_WORDS).alias("stretch")
    seeds = F.collect_list(F.struct("position", "first_position")).alias("seeds")
    return materialize(candidates.groupBy("doc_id", "first_doc", chunk_id).agg(seeds))


def _with_excerpts(
    texts: DataFrame, seeds: DataFrame, matcher: _RepeatMatcher
) -> DataFrame:
    """Collect each document's seeds together with the surrounding excerpts from earlier documents."""
    excerpt_requests = seeds.where("first_doc < doc_id").selectExpr(
        "first_doc AS doc_id", "stretch"
    )
    chunks_by_doc = excerpt_requests.groupBy("doc_id").agg(
        F.collect_set("stretch").alias("stretches")
    )
    source_texts = _join_to_texts(texts, chunks_by_doc)
    excerpts = materialize(
        source_texts.mapInArrow(
            matcher.excerpts, "first_doc long, stretch long, excerpt string"
        )
    )
    seeds_with_excerpts = attach(
        seeds, excerpts, ["first_doc", "stretch"], spread_by="doc_id"
    )
    source_struct = F.struct(
        "stretch", F.expr("IF(first_doc < doc_id, excerpt, NULL) AS excerpt"), "seeds"
    )
    return seeds_with_excerpts.groupBy("doc_id").agg(
        F.collect_list(source_struct).alias("sources")
    )


def _find_repeated_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Return ``(doc_id, start, end)`` for unresolved windows that also occur in an earlier document.

    The earliest copy of such a window is also unresolved: if it contained its anchor's first occurrence, seed
    extension would have resolved every later copy.
    """
    windows = extended.select("doc_id", F.inline("unsettled"))
    doc_id_ranges = windows.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = materialize(doc_id_ranges.where("first < last").drop("last"))
    duplicates = attach(windows, shared_keys, "key", "inner", "doc_id").where(
        "first < doc_id"
    )
    return duplicates.select(
        "doc_id", "start", (F.col("start") + min_words).alias("end")
    )


@dataclass(frozen=True)
class _RepeatMatcher:
    """Executor-side matching logic for a given minimum repeat length and anchor length."""

    min_words: int
    anchor_words: int

    @property
    def flank(self) -> int:
        """Maximum number of words a window extends past its anchor. The next seed covers a match beyond that."""
        return self.min_words - self.anchor_words

    def _winnow(
        self, words: Words, ngram_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of every window and of its anchor."""
        window_starts = np.flatnonzero(words.remaining() >= self.min_words)
        # Store the offset within the window in the rank's low bits, so the minimum also gives the argmin.
        offset_mask = (1 << self.flank.bit_length()) - 1
        ranks = ngram_hashes.astype(np.int32) & ~offset_mask
        min_ranks = ranks.copy()
        for offset in range(1, self.flank + 1):
            np.minimum(
                min_ranks[:-offset], ranks[offset:] | offset, out=min_ranks[:-offset]
            )
        return window_starts, window_starts + (min_ranks[window_starts] & offset_mask)

    def _excerpt_starts(self, chunk_ids: np.ndarray) -> np.ndarray:
        return np.maximum(chunk_ids * EXCERPT_WORDS - self.flank, 0)

    def anchors(self, batch: pa.RecordBatch) -> Postings:
        words = Words(batch["text"])
        ngram_hashes = words.gram_hashes(words.hashes(), self.anchor_words)
        _, window_anchors = self._winnow(words, ngram_hashes)
        anchors = window_anchors[np.diff(window_anchors, prepend=-1) != 0]
        doc_ids = batch["doc_id"].to_numpy()[words.owners[anchors]]
        return Postings(
            ngram_hashes[anchors].view(np.int64),
            doc_ids,
            words.positions(anchors).astype(np.int32),
        )

    def excerpts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(batch["text"])
            row_indices = lengths_to_parent_indices(list_lengths(batch["stretches"]))
            chunk_ids = batch["stretches"].flatten().to_numpy()
            starts = self._excerpt_starts(chunk_ids)
            lengths = (
                np.minimum(
                    (chunk_ids + 1) * EXCERPT_WORDS + self.min_words - 1,
                    words.counts[row_indices],
                )
                - starts
            )
            excerpts = words.joined(
                ranges(words.bounds[row_indices] + starts, lengths), lengths
            )
            yield pa.record_batch(
                {
                    "first_doc": batch["doc_id"].take(row_indices),
                    "stretch": chunk_ids,
                    "excerpt": excerpts,
                }
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(batch["text"])
            hashes = words.hashes()
            seeds, starts, ends = self._grow(words, hashes, batch["sources"])
            window_starts, window_anchors = self._winnow(
                words, words.gram_hashes(hashes, self.anchor_words)
            )
            is_resolved = covered(len(words), starts, ends - self.min_words + 1)
            unresolved_starts = window_starts[
                covered(len(words), seeds, seeds + 1)[window_anchors]
                & ~is_resolved[window_starts]
            ]
            keys = words.gram_hashes(hashes, self.min_words)[unresolved_starts].view(
                np.int64
            )
            unresolved = to_list_array(
                words.owners[unresolved_starts],
                len(batch),
                key=keys,
                start=words.positions(unresolved_starts),
            )
            matches = _find_maximal_spans(words, covered(len(words), starts, ends))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": matches, "unsettled": unresolved}
            )

    def _grow(
        self, words: Words, hashes: np.ndarray, sources: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend the seeds. Return their indices and the starts and ends of matches of at least ``min_words`` words."""
        chunk_ids, excerpts, seed_lists = sources.flatten().flatten()
        positions, first_positions = (
            field.to_numpy() for field in seed_lists.flatten().flatten()
        )
        source_indices = lengths_to_parent_indices(list_lengths(seed_lists))
        row_indices = lengths_to_parent_indices(list_lengths(sources))[source_indices]
        excerpt_words = Words(excerpts)
        excerpt_positions = (
            first_positions - self._excerpt_starts(chunk_ids.to_numpy())[source_indices]
        )
        text_seeds = words.bounds[row_indices] + positions
        excerpt_seeds = excerpt_words.bounds[source_indices] + excerpt_positions
        excerpt_hashes = excerpt_words.hashes()

        max_forward = np.minimum(
            words.counts[row_indices] - positions,
            excerpt_words.counts[source_indices] - excerpt_positions,
        )
        n_forward = count_matching_elements(
            hashes,
            text_seeds,
            excerpt_hashes,
            excerpt_seeds,
            max_forward.clip(0, self.min_words),
        )
        max_backward = np.minimum(positions, excerpt_positions).clip(0, self.flank) * (
            n_forward > 0
        )
        n_backward = count_matching_elements(
            hashes,
            text_seeds - 1,
            excerpt_hashes,
            excerpt_seeds - 1,
            max_backward,
            step=-1,
        )
        long_enough = n_backward + n_forward >= self.min_words
        return (
            text_seeds,
            (text_seeds - n_backward)[long_enough],
            (text_seeds + n_forward)[long_enough],
        )


def _find_maximal_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return each text's maximal spans of consecutive words selected by ``mask``."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[words.bounds] = False
    first = np.flatnonzero(mask & ~continues_span[:-1])
    last = np.flatnonzero(mask & ~continues_span[1:])
    return to_list_array(
        words.owners[first],
        len(words.counts),
        start=words.positions(first),
        end=words.positions(last) + 1,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        text_offsets = np.repeat(words.bounds[:-1], list_lengths(batch["spans"]))
        is_removed = covered(
            len(words),
            *(
                text_offsets + field.to_numpy()
                for field in batch["spans"].flatten().flatten()
            ),
        )
        n_removed = np.bincount(words.owners[is_removed], minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "repeats": _find_maximal_spans(words, is_removed),
                "text": words.joined(
                    np.flatnonzero(~is_removed), words.counts - n_removed
                ),
            }
        )
