from random import Random

import pytest

from fieldledger.llm import postings
from fieldledger.llm.repeats import remove_repeats
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    runs,
    get_text_by_id,
    split_words,
)


def corpus() -> list[tuple]:
    rng = Random(2)
    passage = generate_words(rng, 150)
    long_doc = generate_words(rng, 20_000)
    texts = [
        generate_words(rng, 9)
        + apply_random_edits(rng, passage, 6)[rng.randrange(99) :]
        + generate_words(rng, 9)
        for _ in range(40)
    ]
    texts += [
        generate_words(rng, rng.randint(10, 300), vocabulary=2) for _ in range(25)
    ]
    texts += [
        long_doc,
        long_doc[700:712],
        long_doc[900:913],
        long_doc[5_000:15_000],
        [word.upper() for word in long_doc[:40]],
    ]
    return make_edge_case_rows(
        [" ".join(text) for text in texts] + ["\n".join(generate_words(rng, 20) * 3)]
    )


def expected_removed_positions(texts: dict[int, str]) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in texts.items():
        windows = runs(split_words(text), 13)
        removed[doc_id] = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(13)
        }
        seen.update(windows)
    return removed


@pytest.mark.parametrize(
    ("anchor_words", "hot_keys"), [(7, postings.MAX_HOT_KEYS), (3, 1)]
)
def test_removed_words_match_brute_force(
    spark, monkeypatch, as_if_large, anchor_words, hot_keys
):
    monkeypatch.setattr(postings, "MAX_HOT_KEYS", hot_keys)
    texts = get_text_by_id(rows := corpus())
    actual = collect_by_id(
        remove_repeats(documents(spark, rows), anchor_words=anchor_words)
    )
    assert actual.keys() == texts.keys()
    for doc_id, removed in expected_removed_positions(texts).items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        assert [
            position for start, end in row.repeats for position in range(start, end)
        ] == sorted(removed)
        assert all(end not in removed for _, end in row.repeats)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.text == " ".join(
            word for position, word in enumerate(words) if position not in removed
        )


def test_span_join_does_not_shuffle_bucketed_texts(spark):
    result_df = remove_repeats(
        documents(spark, [(doc_id, "a b c d e f g h i j k l m") for doc_id in range(3)])
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan.partition("Bucketed: true")[0]
    assert sorted((row.doc_id, row.n_removed) for row in result_df.collect()) == [
        (0, 0),
        (1, 13),
        (2, 13),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
