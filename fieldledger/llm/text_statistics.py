"""Document-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.llm.arrays import find_equal_runs, hash_with_tags
from fieldledger.llm.words import (
    Words,
    byte_class,
    in_byte_class,
    split_batches,
    to_utf8_buffer,
)

_CHARACTER_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "punctuation": byte_class(rb"[.,;:'\"()?-]"),
    "symbols": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
    "blanks": byte_class(rb"[\x20\x09-\x0D]"),
}
_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
_SENTENCE_END = byte_class(rb"[.!?\"]")
_NOT_LINE_BREAK = byte_class(rb"[^\r\n]")

STATISTICS = (
    "n_words",
    "word_length",
    "line_words",
    *_CHARACTER_CLASSES,
    "short_words",
    "lettered_words",
    "sentence_ends",
    "finished_lines",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_fives",
    "repeated_lines",
)


def text_statistics(text: Column | str) -> Column:
    """Return ``STATISTICS`` as a struct of doubles, all 0 for null or empty text. All but the first three are ratios."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_statistics_udf(texts: pa.Array) -> pa.Array:
        batch_stats = (
            compute_statistics(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(columns).select(STATISTICS).to_struct_array()
                for columns in batch_stats
            ]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into every expression and filter that uses it.
    return compute_statistics_udf.asNondeterministic()(text)


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    lines = Words(texts, _NOT_LINE_BREAK)
    data, byte_offsets = to_utf8_buffer(texts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    repeated_word_ratio, top_word_ratio = _repetition_ratios(words, hashes)

    def compute_byte_ratio(lookup_table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(in_byte_class(data, lookup_table)), byte_offsets
            )
        ) / np.diff(byte_offsets).clip(1)

    return {
        name: compute_byte_ratio(lookup_table)
        for name, lookup_table in _CHARACTER_CLASSES.items()
    } | {
        "n_words": words.counts.astype(np.float64),
        "word_length": _mean_per_text(words, lengths),
        "line_words": words.counts / lines.counts.clip(1),
        "short_words": _mean_per_text(words, (lengths >= 2) & (lengths <= 3)),
        "lettered_words": _mean_per_text(
            words, in_byte_class(data[words.starts], _LETTER)
        ),
        "sentence_ends": _mean_per_text(
            words, in_byte_class(data[words.ends - 1], _SENTENCE_END)
        ),
        "finished_lines": _mean_per_text(
            lines, in_byte_class(data[lines.ends - 1], _SENTENCE_END)
        ),
        "commonest_word": top_word_ratio,
        "repeated_words": repeated_word_ratio,
        "repeated_pairs": _repetition_ratios(words, words.gram_hashes(hashes, 2))[0],
        "repeated_fives": _repetition_ratios(words, words.gram_hashes(hashes, 5))[0],
        "repeated_lines": _repetition_ratios(lines, lines.hashes())[0],
    }


def _mean_per_text(tokens: Words, values: np.ndarray) -> np.ndarray:
    return np.bincount(tokens.owners, values, len(tokens.counts)) / tokens.counts.clip(
        1
    )


def _repetition_ratios(
    tokens: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of tokens that repeat an earlier one and the most frequent token's fraction."""
    tagged_hashes = hash_with_tags(hashes, tokens.owners)
    order = np.argsort(tagged_hashes)
    run_starts, counts = find_equal_runs(tagged_hashes[order])
    text_indices = tokens.owners[order[run_starts]]
    max_counts = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return np.bincount(text_indices, counts - 1, len(max_counts)) / tokens.counts.clip(
        1
    ), max_counts / tokens.counts.clip(1)
