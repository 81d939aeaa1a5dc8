"""Score texts by their likelihood under a subword unigram model, marginalised over all segmentations.

The model samples pieces independently until it samples end-of-text (Kudo, 2018). Pieces don't cross word boundaries,
so a text's lattice is a chain of word lattices, and the forward algorithm runs once per distinct word in the corpus.
The pieces come from an existing vocabulary. Its scores initialise the weights, which are then adapted to the corpus
by expectation maximisation (EM) over all training words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.arrays import find_in_sorted
from fieldledger.llm.corpus import select_texts_by_id
from fieldledger.llm.lattice import Lattice, PieceTrie
from fieldledger.llm.words import BATCH_BYTES, Words, split_batches
from fieldledger.sources.scratch import materialize

# Maximum number of frequent words to broadcast, at 24 bytes each. All other words are looked up with a join.
MAX_BROADCAST_WORDS = 500_000
# Strength of the vocabulary prior, as a pseudocount of training pieces.
PRIOR_PIECES = 1_000
_LATTICE_BYTES = 32 << 10


def score_documents(
    docs: DataFrame,
    vocabulary: Mapping[bytes, float],
    held_out: Column,
    adaptation_steps: int = 2,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    ``vocabulary`` maps each piece to its log weight; missing single bytes get the minimum weight. ``held_out`` is a
    predicate on ``doc_id`` and ``text``; matching documents are scored but excluded from training. With zero
    adaptation steps the vocabulary's weights are kept, and only the end-of-text probability is learned.

    Tokens are the words, with A-Z lowercased, plus one end-of-text token. ``score`` is the text's log10 probability.
    ``base_score`` is the same measure under a whole-token baseline with add-one smoothing, and ``n_known`` counts the
    document's tokens that occur in the training data.

    A null or blank text has only the end-of-text token. Without training documents ``base_score`` is 0. Rows with a
    null id are dropped, duplicate ids keep the text that sorts last, other columns are ignored, and empty input gives
    an empty result. Words are looked up by 64-bit hash.
    """
    texts = select_texts_by_id(docs).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    by_word = texts.mapInArrow(
        _count_words, "word string, n_train long, n_all long"
    ).groupBy("word")
    words = materialize(
        by_word.agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )
    n_train_docs = texts.where("NOT held_out").count()
    n_words, n_types = words.selectExpr(
        "coalesce(sum(n_train), 0)", "count_if(n_train > 0)"
    ).first()
    n_tokens = n_words + n_train_docs
    n_types = n_types + (n_train_docs > 0)

    trie, log_weights = _fit_unigram_model(
        words.where("n_train > 0"), vocabulary, n_words, n_train_docs, adaptation_steps
    )
    doc_totals = _sum_per_document(
        texts, _score_words(words, trie, log_weights), broadcast_words
    )
    doc_length = F.col("n_words") + 1
    base_score = (
        F.col("log_counts")
        + math.log10(n_train_docs + 1)
        - doc_length * math.log10(n_tokens + n_types + 1)
    )
    return doc_totals.select(
        "doc_id",
        "held_out",
        doc_length.alias("n_tokens"),
        (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        ((F.col("log_marginal") + float(log_weights[-1])) / math.log(10)).alias(
            "score"
        ),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=BATCH_BYTES):
        words = Words(batch["text"], fold=True)
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        n_train = np.bincount(
            word_ids[is_train[words.owners]], minlength=len(encoded.dictionary)
        )
        unique_words = encoded.dictionary.cast(pa.string())
        yield pa.record_batch(
            {"word": unique_words, "n_train": n_train, "n_all": np.bincount(word_ids)}
        )


def _fit_unigram_model(
    words: DataFrame,
    vocabulary: Mapping[bytes, float],
    n_words: int,
    n_train_docs: int,
    n_steps: int,
) -> tuple[PieceTrie, np.ndarray]:
    """Run EM and return the piece trie and log probabilities. The last entry is for end-of-text."""
    vocabulary = dict.fromkeys(
        (bytes([byte]) for byte in range(256)), min(vocabulary.values())
    ) | dict(vocabulary)
    trie = PieceTrie.of(list(vocabulary))
    scores = np.array(list(vocabulary.values()), np.float64)
    prior = np.exp(scores - np.logaddexp.reduce(scores))

    def estimate_log_probs(piece_counts: np.ndarray) -> np.ndarray:
        smoothed = np.append(piece_counts + PRIOR_PIECES * prior, n_train_docs + 1)
        return np.log(smoothed / smoothed.sum())

    log_weights = estimate_log_probs(n_words * prior)
    for _ in range(n_steps):
        log_weights = estimate_log_probs(
            _compute_expected_counts(words, trie, log_weights[:-1])
        )
    return trie, log_weights


def _compute_expected_counts(
    words: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_weights))
        for batch in split_batches(batches, "word", _LATTICE_BYTES):
            counts += Lattice(trie, batch["word"]).expected_uses(
                log_weights, batch["n_train"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        words.mapInArrow(accumulate_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_weights))


def _score_words(
    words: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "word", _LATTICE_BYTES):
            keys = Words(batch["word"]).hashes().view(np.int64)
            marginals = Lattice(trie, batch["word"]).log_marginals(log_weights)
            yield batch.set_column(0, "key", pa.array(keys)).append_column(
                "log_marginal", pa.array(marginals)
            )

    return materialize(
        words.mapInArrow(
            score_partition, "key long, n_train long, n_all long, log_marginal double"
        )
    )


def _collect_frequent_words(word_scores: DataFrame, max_words: int) -> list[np.ndarray]:
    """Collect the keys, training counts and scores of the most frequent words, sorted by key.

    Words are bucketed by log2 frequency, and whole buckets are included while the total fits in ``max_words``.
    """
    bucket = F.floor(F.log2("n_all"))
    sizes = sorted(word_scores.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, total in zip(sizes, accumulate(row[1] for row in sizes))
        if total <= max_words
    ]
    table = (
        word_scores.where(bucket.isin(top_buckets))
        .drop("n_all")
        .toArrow()
        .sort_by("key")
    )
    return [column.to_numpy() for column in table.columns]


def _sum_per_document(
    texts: DataFrame, word_scores: DataFrame, broadcast_words: int
) -> DataFrame:
    """Aggregate word counts and scores per document.

    Frequent words are summed map-side from a broadcast lookup. Only rare words are shuffled, which avoids join skew.
    """
    frequent_words = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(word_scores, broadcast_words)
    )

    def sum_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, counts, marginals = frequent_words.value
        for batch in split_batches(batches):
            words = Words(batch["text"], fold=True)
            unique_keys, inverse = np.unique(
                words.hashes().view(np.int64), return_inverse=True
            )
            key_idx = find_in_sorted(keys, unique_keys)[inverse]
            is_rare = key_idx < 0
            doc_idx = words.owners[key_idx >= 0]
            key_idx = key_idx[key_idx >= 0]
            rare_offsets = np.searchsorted(
                np.flatnonzero(is_rare), words.bounds
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_words": words.counts,
                    "n_known": np.bincount(
                        doc_idx[counts[key_idx] > 0], minlength=len(batch)
                    ),
                    "log_counts": np.bincount(
                        doc_idx, np.log10(counts[key_idx] + 1), len(batch)
                    ).astype(np.float64),
                    "log_marginal": np.bincount(
                        doc_idx, marginals[key_idx], len(batch)
                    ).astype(np.float64),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, unique_keys[inverse[is_rare]]
                    ),
                }
            )

    sum_fields = "n_words long, n_known long, log_counts double, log_marginal double"
    partial_sums = materialize(
        texts.mapInArrow(
            sum_frequent_words,
            f"doc_id long, held_out boolean, {sum_fields}, rare array<long>",
        )
    )
    rare_scores = partial_sums.select("doc_id", F.explode("rare").alias("key")).join(
        word_scores, "key"
    )
    rare_scores = rare_scores.selectExpr(
        "doc_id",
        "bigint(n_train > 0) AS n_known",
        "log10(n_train + 1) AS log_counts",
        "log_marginal",
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_words", "n_known", "log_counts", "log_marginal")
    )
    combined = partial_sums.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"), *sum_exprs
    )
