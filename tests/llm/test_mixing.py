from collections import Counter
from dataclasses import replace
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from fieldledger.llm.mixing import (
    OTHER,
    MixRecipe,
    allocate_leaf_budgets,
    mix,
    mix_documents,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_words,
    split_words,
)

RECIPE = MixRecipe(
    domains={"web": 2, "books": 1, OTHER: 1},
    languages={"en": 1, "fr": 1, OTHER: 0.5},
    sources={"web": {"a": 3, "b": 1}, "books": {"c": 1, "d": 0}},
    max_epochs=3,
)
A = ("web", "en", "a")
B = ("web", "en", "b")
FRENCH = ("web", "fr", "a")
BOOKS = ("books", "en", "c")


@pytest.mark.parametrize(
    ("available", "wanted"),
    [
        ([999, 999, 999, 999], [300, 100, 400, 400]),
        ([50, 999, 999, 999], [150, 250, 400, 400]),
        ([50, 10, 999, 999], [150, 30, 620, 400]),
        ([50, 10, 20, 999], [150, 30, 60, 960]),
        ([50, 10, 20, 0], [150, 30, 60, 0]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_first(available, wanted):
    leaves = [A, B, FRENCH, BOOKS, ("books", "en", "d")]
    budgets = allocate_leaf_budgets(
        dict(zip(leaves, [*available, 999])), replace(RECIPE, tokens=1_200)
    )
    assert [budgets[leaf] for leaf in leaves] == [*wanted, 0]


def corpus() -> list[tuple]:
    rng = Random(9)
    rows = make_edge_case_rows(
        [" ".join(generate_words(rng, rng.randint(1, 80))) for _ in range(400)]
        + ["w " * 5_000]
    )
    return [
        (
            *row,
            rng.choice(["en", "en", "fr", "xx", None]),
            rng.choice([*"aaaaabcdz", None]),
        )
        for row in rows
    ]


def test_each_leaf_selects_longest_prefix_of_epochs_within_budget(spark):
    docs = documents(spark, corpus())
    all_samples = sorted(
        mix(docs, replace(RECIPE, tokens=10**9)).collect(),
        key=lambda sample: sample[1:],
    )
    eligible_rows = [
        row for row in corpus() if split_words(row[1] or "") and row[3] != "d"
    ]
    assert Counter(sample.document[:4] for sample in all_samples) == Counter(
        eligible_rows * 3
    )
    assert all(
        sample.n_tokens == len(split_words(sample.document.text))
        for sample in all_samples
    )

    available_tokens, expected, recipe = Counter(), [], replace(RECIPE, tokens=20_000)
    for sample in all_samples:
        available_tokens[sample[1:4]] += sample.n_tokens * (sample.epoch == 0)
    remaining_budgets = allocate_leaf_budgets(available_tokens, recipe)
    for sort_key, tied_samples in groupby(all_samples, lambda sample: sample[1:6]):
        tied_samples = list(tied_samples)
        remaining_budgets[sort_key[:3]] -= sum(
            sample.n_tokens for sample in tied_samples
        )
        expected += tied_samples * (remaining_budgets[sort_key[:3]] >= 0)
    assert Counter(mix(docs.repartition(3), recipe).collect()) == Counter(expected)
    assert {sample.epoch for sample in expected} == {0, 1, 2}


def test_seed_determines_sampled_rows(spark):
    docs = documents(spark, [(doc_id, "text", "en", "a") for doc_id in range(100)])
    first, second = (
        mix_documents(docs, replace(RECIPE, tokens=45, seed=seed), F.lit(2)).collect()
        for seed in (1, 2)
    )
    assert (
        len(first) == len(second) == 22
        and set(first) != set(second)
        and set(first) <= set(docs.collect())
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix(documents(spark, []), RECIPE).collect() == []


def test_rejects_source_in_multiple_domains():
    with pytest.raises(ValueError):
        replace(RECIPE, sources={"web": {"a": 1}, "books": {"a": 1}})
