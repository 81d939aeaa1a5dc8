from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldledger.llm.arrays import lengths_to_offsets
from fieldledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from fieldledger.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    generate_words,
    runs,
    get_text_by_id,
    split_words,
)

RANDOM = Random(3)
LONG = generate_words(RANDOM, 40)
BINARY = generate_words(RANDOM, 200, vocabulary=2)
BENCHMARK_ITEMS = [
    (10, " ".join(LONG)),
    (9, ", ".join(LONG[5:25])),
    (2, "Été one!"),
    (2, "ho " * 20),
    (3, " ".join(BINARY)),
]
BENCHMARK_ITEMS += [(4, None), (5, "?!"), (None, "no id"), BENCHMARK_ITEMS[0]]
TEXTS = [
    LONG,
    LONG[:12],
    LONG[3:16] + generate_words(RANDOM, 247),
    LONG[:13] + generate_words(RANDOM, 248),
    LONG[20:] + LONG[:20],
]
TEXTS += [
    generate_words(RANDOM, 20_000, vocabulary=2),
    LONG[:7],
    LONG[7:14],
    ["Été-ONE;", "été one", "no id"],
]
ROWS = make_edge_case_rows([" ".join(text) for text in TEXTS])


def tokenize(text: str | None) -> list[str]:
    return split_words(text or "", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold=True)


def verdict(text: str) -> tuple:
    tokens = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        n = min(len(tokenize(item_text)), 13) or 13
        item_ngrams = set(runs(tokenize(item_text), n))
        starts = [
            start for start, ngram in enumerate(runs(tokens, n)) if ngram in item_ngrams
        ]
        matched_positions.update(
            start + offset for start in starts for offset in range(n)
        )
        item_ids.update([str(item_id)] if starts and item_id is not None else [])
    return (
        len(tokens),
        len(matched_positions),
        sorted(item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(
        [(*item, 0) for item in items], "item_id long, text string, doc_id long"
    )


@pytest.mark.parametrize("part_bytes", [10**6, 600])
def test_contamination_matches_brute_force_ngram_search(spark, part_bytes):
    actual = collect_by_id(
        find_contamination(
            documents(spark, ROWS), benchmark(spark), part_bytes=part_bytes
        )
    )
    texts = get_text_by_id(ROWS)
    assert {doc_id: row[1:5] for doc_id, row in actual.items()} == {
        doc_id: verdict(text) for doc_id, text in texts.items()
    }
    swapped_doc_matches = actual[ROWS[4][0]].matches
    assert swapped_doc_matches == [
        (0, 20, "10", 20),
        (20, 20, "10", 0),
        (25, 15, "9", 0),
    ]


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, ROWS)
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert set(collect_by_id(clean_docs)) == {
        doc_id for doc_id, text in get_text_by_id(ROWS).items() if not verdict(text)[-1]
    }


def test_finds_longest_match_per_benchmark_item(spark):
    docs = documents(spark, [(1, "a b c d e"), (2, "x c d e f g y"), (3, None)])
    items = benchmark(spark, [(7, "q b c d e f g z"), (8, "a"), (9, "absent")])
    assert sorted(find_longest_matches(docs, items).collect()) == [
        ("7", 5, 2, 2, 1),
        ("8", 1, 0, 1, 0),
    ]


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    actual = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert actual.collect() == [(1, 2, 0, [], False, [])]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1))
def test_suffixes_are_sorted(texts):
    index = SuffixArray(
        np.array(sum(texts, []), np.uint64),
        lengths_to_offsets([len(text) for text in texts]),
    )
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
