from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldledger.llm.corpus import resolve_tokenizer_path
from fieldledger.llm.jobs import TOKEN_RANKS_FILE
from fieldledger.llm.packing import (
    to_matrix,
    best_fit_decreasing,
    pack_documents,
    write_sequences,
)
from fieldledger.llm.tokens import Tokenizer
from tests.llm.corpora import make_edge_case_rows, documents, generate_words

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "\x85",
    "\x1c",
    "the",
    "'s",
    "'",
    "é",
    "🙂",
    "12",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(resolve_tokenizer_path(TOKEN_RANKS_FILE))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, counts = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_id]
        for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


def test_long_whitespace_run_round_trips(tokenizer):
    text = "a" + " \n" * 1_000_000 + "b"
    ids, _ = tokenizer.encode(pa.array([text]))
    assert tokenizer.encoding.decode(ids[:-1].tolist()) == text


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_remaining_capacities_match_linear_scan(sizes):
    capacities = []
    for size in sorted(sizes, reverse=True):
        if not any(capacity >= size for capacity in capacities):
            capacities.append(16)
        capacities[
            capacities.index(
                min(capacity for capacity in capacities if capacity >= size)
            )
        ] -= size
    bin_ids = best_fit_decreasing(np.array(sizes, np.int64), 16)
    assert sorted(16 - np.bincount(bin_ids, sizes)) == sorted(capacities)


def test_written_sequences_preserve_all_tokens(spark, tokenizer, out):
    rng = Random(12)
    rows = make_edge_case_rows(
        [
            " ".join(generate_words(rng, size))
            for size in [*rng.choices(range(1, 60), k=300), 400_000]
        ]
    )
    write_sequences(
        pack_documents(documents(spark, rows), tokenizer, length=64, pool_tokens=1_000),
        str(out),
    )
    table = pq.read_table(out)
    segment_counts = Counter()
    matrices = (
        to_matrix(table["input_ids"], 64).tolist(),
        to_matrix(table["position_ids"], 64).tolist(),
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        spans, padding = list(pairwise(row["cu_seqlens"])), 64 - row["n_tokens"]
        assert (
            positions
            == [position for start, end in spans for position in range(end - start)]
            + [0] * padding
        )
        assert ids[row["n_tokens"] :] == [tokenizer.end_id] * padding
        segment_counts.update(
            (*segment.values(), *ids[start:end])
            for segment, (start, end) in zip(row["segments"], spans, strict=True)
        )

    encoded = [
        (doc_id, [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id])
        for doc_id, text in rows
        if text
    ]
    assert segment_counts == Counter(
        (doc_id, offset, *ids[offset : offset + 64])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), 64)
    )
    assert len(table.group_by(["shard", "sequence"]).aggregate([])) == len(table)
    assert sum(64 - n_tokens for n_tokens in table["n_tokens"].to_pylist()) < 2_000


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []
