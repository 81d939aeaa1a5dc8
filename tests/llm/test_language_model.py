import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldledger.llm.corpus import resolve_tokenizer_path
from fieldledger.llm.jobs import SENTENCEPIECE_MODEL_FILE
from fieldledger.llm.language_model import PRIOR_PIECES, score_documents
from fieldledger.llm.lattice import Lattice, PieceTrie, read_vocabulary
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    generate_words,
    get_text_by_id,
    split_words,
)

TOKEN_PROBABILITIES = {
    b" ": 0.2,
    b"a": 0.1,
    b"b": 0.1,
    b" a": 0.15,
    b"ab": 0.2,
    b"bab": 0.05,
    b"aa": 0.2,
}


def enumerate_segmentations(text: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in TOKEN_PROBABILITIES if text.startswith(piece)]
    return (
        [
            [piece, *rest]
            for piece in prefixes
            for rest in enumerate_segmentations(text[len(piece) :])
        ]
        if text
        else [[]]
    )


def chance(pieces: list[bytes]) -> float:
    return math.prod(TOKEN_PROBABILITIES[piece] for piece in pieces)


def test_lattice_marginalizes_over_all_segmentations():
    words = ["a", "abab", "aaaabab", "bb"]
    counts = np.array([1, 2, 3, 4])
    log_weights = np.log(list(TOKEN_PROBABILITIES.values()))
    lattice = Lattice(PieceTrie.of(list(TOKEN_PROBABILITIES)), pa.array(words))
    expected_counts = Counter()
    word_segmentations = [
        enumerate_segmentations(f" {word}".encode()) for word in words
    ]
    for count, segmentations in zip(counts, word_segmentations):
        for pieces in segmentations:
            for piece in pieces:
                expected_counts[piece] += (
                    count * chance(pieces) / sum(map(chance, segmentations))
                )
    assert np.exp(lattice.log_marginals(log_weights)) == pytest.approx(
        [sum(map(chance, segmentations)) for segmentations in word_segmentations]
    )
    assert lattice.expected_uses(log_weights, counts) == pytest.approx(
        [expected_counts[piece] for piece in TOKEN_PROBABILITIES]
    )


def test_very_long_word_does_not_underflow():
    lattice = Lattice(PieceTrie.of(list(TOKEN_PROBABILITIES)), pa.array(["b" * 70_000]))
    assert lattice.log_marginals(
        np.log(list(TOKEN_PROBABILITIES.values()))
    ) == pytest.approx([math.log(0.2) + 70_000 * math.log(0.1)])


def test_scores_match_formulas_for_broadcast_and_joined_words(spark):
    rng = Random(4)
    rows = make_edge_case_rows(
        [
            " ".join(generate_words(rng, 40, 30) + generate_words(rng, 10))
            for _ in range(30)
        ]
    )
    tokens_by_id = {
        doc_id: [*split_words(text, fold=True), None]
        for doc_id, text in get_text_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if doc_id % 3
        for token in tokens
    )
    eos_probability = (counts[None] + 1) / (counts.total() + 1 + PRIOR_PIECES)

    scores_df = score_documents(
        documents(spark, rows),
        {b"a": 0.0},
        F.col("doc_id") % 3 == 0,
        0,
        broadcast_words=40,
    )
    actual = collect_by_id(scores_df)
    assert actual.keys() == tokens_by_id.keys()
    for doc_id, tokens in tokens_by_id.items():
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_bytes = sum(len(word.encode()) + 1 for word in tokens[:-1])
        assert actual[doc_id][1:5] == (
            doc_id % 3 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert actual[doc_id][5:] == pytest.approx(
            (
                baseline_score,
                n_bytes * math.log10((1 - eos_probability) / 256)
                + math.log10(eos_probability),
            )
        )


def test_weight_adaptation_increases_likelihood_of_held_out_in_domain_text(spark):
    rng = Random(5)
    vocabulary = read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    docs = documents(
        spark,
        [
            (0, "the quick brown fox"),
            *((doc_id, " ".join(generate_words(rng, 300))) for doc_id in range(1, 20)),
        ],
    )
    before, after = (
        collect_by_id(score_documents(docs, vocabulary, F.col("doc_id") < 2, steps))
        for steps in (0, 2)
    )
    assert before[1].score < after[1].score < 0
    assert after[0].score < before[0].score


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_documents(documents(spark, []), {b"a": 0.0}, F.lit(False), 1).collect()
        == []
    )
    row = score_documents(
        documents(spark, [(1, "a b")]), {b"a": 0.0}, F.lit(True), 1
    ).first()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0
