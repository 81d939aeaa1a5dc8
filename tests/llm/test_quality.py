from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fieldledger.llm import quality
from fieldledger.llm.rule_ensemble import fit_rules
from fieldledger.llm.text_statistics import STATISTICS, compute_statistics
from tests.llm.corpora import make_edge_case_rows, documents, generate_words

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(rng: Random, is_high_quality: bool) -> str:
    """Generate synthetic text, deliberately corrupted unless `is_high_quality` is true."""
    words = generate_words(rng, rng.randint(30, 200))
    corrupted_variants = [
        [f"{word}###" for word in words],
        [word.upper() for word in words],
        words[:4] * 20,
    ]
    return " ".join(words if is_high_quality else rng.choice(corrupted_variants)) + "."


def predict_probabilities(model, statistics: dict) -> np.ndarray:
    rule_masks = (
        np.all([condition.holds(statistics) for condition in rule], axis=0)
        for rule in model.weights
    )
    return 1 / (
        1
        + np.exp(
            -model.intercept
            - sum(
                mask * weight
                for mask, weight in zip(rule_masks, model.weights.values())
            )
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    rows = [(doc_id, generate_text(rng, doc_id % 4 > 0)) for doc_id in range(500)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
    ]
    return quality.train(
        documents(spark, [*rows, rows[0], (None, None)]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        400,
    )


def test_sparse_model_classifies_unseen_documents(spark, model):
    rng = Random(7)
    docs = documents(
        spark, [(doc_id, generate_text(rng, doc_id % 2 > 0)) for doc_id in range(100)]
    )
    filtered_df = quality.filter_by_quality_score(docs, model)
    assert sorted(filtered_df.collect()) == sorted(
        docs.where("doc_id % 2 = 1").collect()
    )
    assert 0 < len(model.weights) < 20 and " if " in str(model)


def test_compiled_rule_scores_match_fitted_model(spark, model):
    rows = make_edge_case_rows(["a b.", "A### B###", "w " * 100_000])
    scored_rows = quality.score_documents(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    expected = predict_probabilities(
        model, compute_statistics(pa.array([row.text or "" for row in scored_rows]))
    )
    assert [row.score for row in scored_rows] == pytest.approx(list(expected))
    assert [row.predicted for row in scored_rows] == list(expected >= 0.3)


def test_lasso_recovers_feature_interaction_from_noisy_data():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3_000) for name in "abcdef"} for _ in range(2))
    model = fit_rules(
        train,
        (((train["a"] > 0.5) & (train["b"] < 0.6)) ^ (rng.random(3_000) < 0.05)).astype(
            int
        ),
    )
    assert (
        np.mean(
            (predict_probabilities(model, test) > 0.5)
            == ((test["a"] > 0.5) & (test["b"] < 0.6))
        )
        > 0.97
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = quality.train(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score_documents(documents(spark, []), model).collect() == []
    assert (
        quality.score_documents(documents(spark, [(1, None)]), model).first().score
        == 0.5
    )


def test_text_statistics_match_known_values():
    actual = {
        name: list(values)
        for name, values in compute_statistics(
            pa.array(["Go go go.\nGo go go.\n#1", None])
        ).items()
    }
    assert set(actual) == set(STATISTICS) and not any(
        values[1] for values in actual.values()
    )
    expected = {
        "n_words": 7,
        "capitals": 2 / 22,
        "symbols": 1 / 22,
        "repeated_words": 3 / 7,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)
