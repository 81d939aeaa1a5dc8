from itertools import combinations
from random import Random

import numpy as np
import pytest

from fieldledger.llm.count_tree import CountTree, meets_jaccard_threshold
from fieldledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_words,
    runs,
    get_text_by_id,
    split_words,
)


def corpus() -> list[tuple]:
    rng = Random(1)
    base = generate_words(rng, 90)
    boilerplate = generate_words(rng, 60)
    chain = generate_words(rng, 200)
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(70)]
    texts += [boilerplate + generate_words(rng, rng.randint(3, 25)) for _ in range(30)]
    texts += [chain[start : start + 80] for start in range(0, 120, 9)]
    texts += [generate_words(rng, rng.randint(1, 60), vocabulary=2) for _ in range(30)]
    # Boundary cases: 6 of 8 shared shingles is exactly the 75% threshold, and 8 of 11 is just below it.
    at_threshold = generate_words(rng, 12)
    below_threshold = generate_words(rng, 15)
    texts += [
        at_threshold,
        at_threshold[:10],
        below_threshold,
        below_threshold[:12],
        generate_words(rng, 30_000),
    ]
    return make_edge_case_rows(
        [" ".join(text) for text in texts] + ["\n".join(base).upper()]
    )


ROWS = corpus()
WORDS = {
    doc_id: split_words(text, fold=True)
    for doc_id, text in get_text_by_id(ROWS).items()
}
SHINGLE_SETS = {
    doc_id: set(runs(words, min(len(words), 5) or 5)) for doc_id, words in WORDS.items()
}
SIMILAR_PAIRS = {
    (a, b): len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
    for a, b in combinations(SHINGLE_SETS, 2)
    if SHINGLE_SETS[a] & SHINGLE_SETS[b]
    and 100 * len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
    >= 75 * len(SHINGLE_SETS[a] | SHINGLE_SETS[b])
}


def components() -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in SHINGLE_SETS}
    while unmerged_pairs := [
        (a, b) for a, b in SIMILAR_PAIRS if labels[a] != labels[b]
    ]:
        for a, b in unmerged_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_clusters_match_brute_force_when_cells_are_split(spark, as_if_large):
    clusters_df = cluster_near_duplicates(
        documents(spark, ROWS), SimilarityConfig(block_shingles=900)
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, len(SHINGLE_SETS[doc_id]), component_id)
        for doc_id, component_id in components().items()
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, ROWS), SimilarityConfig(groups=8, block_shingles=2_000)
    )
    set_ids = {
        a: (
            min(b for b in SHINGLE_SETS if SHINGLE_SETS[b] == SHINGLE_SETS[a])
            if SHINGLE_SETS[a]
            else a
        )
        for a in SHINGLE_SETS
    }
    assert {row.doc_id: row.set_id for row in membership_df.collect()} == set_ids
    expected = [
        (a, b, n, n / len(SHINGLE_SETS[a] | SHINGLE_SETS[b]))
        for (a, b), n in SIMILAR_PAIRS.items()
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(components().values())
    )
    assert set(deduplicated_rows) <= set(docs.collect())


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_count_tree_candidates_match_brute_force():
    counts = np.random.default_rng(0).poisson(3, (700, 12))
    sizes = counts.sum(axis=1) + np.arange(700) % 3
    tree = CountTree(counts, sizes)
    for point, size in zip(counts[:50], sizes):
        expected = np.flatnonzero(
            meets_jaccard_threshold(
                np.minimum(counts, point).sum(axis=1), size, sizes, 70
            )
        )
        assert sorted(tree.candidates(point, size, 70)) == list(expected)
        assert len(expected) < 100


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
