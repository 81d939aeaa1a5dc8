import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from fieldledger.plans.modelling import jobs
from tests.made_up import (
    BASE_DATETIME,
    generate_edge_case_tables,
    make_sighting,
    make_transect_row,
)
from tests.support import (
    run_reference_sql,
    group_by_key,
    read_input_rows,
    index_by_key,
    collect_rows,
)


class EvaluationCase:
    """Training labels, holdout labels and predictions used to evaluate a model."""

    def __init__(self, predictions_df, rows, label, is_labelled, is_holdout):
        scores = index_by_key(collect_rows(predictions_df), "fid")
        labelled = [
            row for row in rows if row[label] is not None and is_labelled(row[label])
        ]
        holdout = [row for row in labelled if is_holdout(row)]
        expected_splits = {row["fid"]: "holdout" for row in holdout} | {
            row["fid"]: "unlabelled" for row in rows if row[label] is None
        }
        assert {fid: row["split"] for fid, row in scores.items()} == expected_splits
        self.all_predictions = {
            fid: row[predictions_df.columns[-1]] for fid, row in scores.items()
        }
        self.training = [row[label] for row in labelled if not is_holdout(row)]
        self.truth = np.array([row[label] for row in holdout])
        self.predicted = np.array([self.all_predictions[row["fid"]] for row in holdout])


def read_dated_rows(data):
    return [
        row
        for row in read_input_rows(
            data, "occurrence_staging", "fid", "date_min", "import_valid", "cd_hab"
        )
        if row["date_min"]
    ]


def on_a_fifth_day(row):
    return row["date_min"].day % 5 == 0


def acceptance(spark, data):
    return EvaluationCase(
        jobs.predict_review_outcome(spark, data),
        read_dated_rows(data),
        "import_valid",
        lambda _: True,
        on_a_fifth_day,
    )


def habitats(spark, data):
    habitat_ids = {
        row["entry_id"]
        for row in read_input_rows(data, "registers")
        if row["kind"] == "habitat"
    }
    return EvaluationCase(
        jobs.predict_missing_habitat(spark, data),
        read_dated_rows(data),
        "cd_hab",
        habitat_ids.__contains__,
        on_a_fifth_day,
    )


def counts(spark, data):
    rows = [
        row
        for row in read_input_rows(
            data, "transect_staging", "fid", "cd_nom", "effectif"
        )
        if row["cd_nom"] is not None
    ]
    return EvaluationCase(
        jobs.impute_transect_counts(spark, data),
        rows,
        "effectif",
        lambda n: n >= 1,
        lambda row: row["fid"] % 5 == 0,
    )


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def test_acceptance_model_meets_holdout_auc_threshold(spark, sample):
    evaluation = acceptance(spark, sample)
    ranks = pd.Series(evaluation.predicted).rank().to_numpy()
    n_accepted = evaluation.truth.sum()
    roc_auc = (ranks[evaluation.truth].mean() - (n_accepted + 1) / 2) / (
        len(ranks) - n_accepted
    )
    assert roc_auc >= 0.70


def test_habitat_model_beats_majority_class_baseline(spark, sample):
    evaluation = habitats(spark, sample)
    ((majority_class, _),) = Counter(evaluation.training).most_common(1)
    assert (
        np.mean(evaluation.predicted == evaluation.truth)
        >= np.mean(evaluation.truth == majority_class) + 0.4
    )


def test_count_model_beats_mean_baseline(spark, sample):
    evaluation = counts(spark, sample)

    def mean_poisson_deviance(estimate):
        return np.mean(
            2
            * (
                evaluation.truth * np.log(evaluation.truth / estimate)
                - evaluation.truth
                + estimate
            )
        )

    assert mean_poisson_deviance(evaluation.predicted) <= 0.5 * mean_poisson_deviance(
        np.mean(evaluation.training)
    )


def test_all_predictions_are_in_valid_range(spark, data_dir):
    assert all(
        0 <= probability <= 1
        for probability in acceptance(spark, data_dir).all_predictions.values()
    )
    assert all(
        0 < count < math.inf
        for count in counts(spark, data_dir).all_predictions.values()
    )
    evaluation = habitats(spark, data_dir)
    assert set(evaluation.all_predictions.values()) <= (
        set(evaluation.training) or {None}
    )


def test_habitat_predictions_are_null_without_training_labels(spark, tables):
    data = tables(
        occurrence_staging=[make_sighting(fid, cd_hab=None) for fid in (1, 2, 3)]
    )
    assert sorted(jobs.predict_missing_habitat(spark, data).collect()) == [
        (fid, "unlabelled", None) for fid in (1, 2, 3)
    ]


def test_holdout_labels_do_not_leak_into_predictions(spark, tables):
    original = generate_edge_case_tables()
    altered = original | {
        "occurrence_staging": [
            (
                row
                | {
                    "import_valid": row["import_valid"] and False,
                    "cd_hab": {1: 2, 2: 3, 3: 1}.get(row["cd_hab"], row["cd_hab"]),
                }
                if row["date_min"] and on_a_fifth_day(row)
                else row
            )
            for row in original["occurrence_staging"]
        ],
        "transect_staging": [
            (
                row | {"effectif": row["effectif"] and 50 * row["effectif"]}
                if row["fid"] % 5 == 0
                else row
            )
            for row in original["transect_staging"]
        ],
    }
    original_dir = tables(**original)
    altered_dir = tables(**altered)
    for evaluate in (acceptance, habitats, counts):
        assert evaluate(spark, altered_dir).all_predictions == pytest.approx(
            evaluate(spark, original_dir).all_predictions
        )


def estimate_max_likelihood_slope(transects):
    """Estimate the slope by bisecting on the sign of the profile likelihood's derivative."""
    low, high = -1.0, 1.0
    series = [
        np.array(
            [(r["visit_year"], r["n_walks"], r["total"]) for r in rows], dtype=float
        ).T
        for rows in transects
    ]
    for _ in range(45):
        slope, gradient = (low + high) / 2, 0.0
        for years, walks, totals in series:
            weights = walks * np.exp(slope * years - max(slope * years))
            gradient += (totals - totals.sum() * weights / weights.sum()) @ (
                years - years[0]
            )
        low, high = (slope, high) if gradient > 0 else (low, slope)
    return low


def test_trends_match_maximum_likelihood_estimates(spark, data_dir):
    fits = index_by_key(
        collect_rows(jobs.fit_abundance_trends(spark, data_dir)), "cd_nom"
    )
    for (taxon,), rows in group_by_key(
        run_reference_sql(data_dir, "transect_abundance_index"), "cd_nom"
    ).items():
        if transects := [
            yearly_rows
            for yearly_rows in group_by_key(rows, "transect").values()
            if len(yearly_rows) > 1
        ]:
            assert fits.pop(taxon) == {
                "cd_nom": taxon,
                "n_transects": len(transects),
                "n_individuals": sum(
                    row["total"] for yearly_rows in transects for row in yearly_rows
                ),
                "yearly_factor": pytest.approx(
                    math.exp(estimate_max_likelihood_slope(transects)), rel=1e-9
                ),
            }
    assert not fits


def test_trends_match_known_values(spark, tables):
    walks = [
        (10, 2020, 1, 4),
        (10, 2021, 1, 8),
        (10, 2021, 2, 8),
        (11, 2020, 1, 5),
        (12, 2021, 2, 5),
    ]
    rows = [
        make_transect_row(
            fid,
            cd_nom=taxon,
            visit_date_min=BASE_DATETIME.replace(year=year, day=day),
            effectif=count,
        )
        for fid, (taxon, year, day, count) in enumerate(walks)
    ]
    # A mistyped year must not overflow the exponentials.
    rows += [
        make_transect_row(
            10 + year,
            transect="B",
            cd_nom=13,
            visit_date_min=BASE_DATETIME.replace(year=year),
        )
        for year in (2024, 3024)
    ]
    fits = {
        row["cd_nom"]: row["yearly_factor"]
        for row in collect_rows(
            jobs.fit_abundance_trends(spark, tables(transect_staging=rows))
        )
    }
    assert fits == pytest.approx({10: 2, 11: 1 / math.e, 12: math.e, 13: 1})
