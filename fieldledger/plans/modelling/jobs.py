"""Model training jobs. Each predictive job saves its model under ``out_dir`` and scores with the saved model.

A fifth of the labelled rows is held out from training and also scored, for model evaluation.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fieldledger.models import acceptance, counts, habitats
from fieldledger.models.holdout import (
    EVERY_FIFTH_DAY,
    EVERY_FIFTH_ROW,
    split_train_and_scoring,
)
from fieldledger.models.trends import fit_trends
from fieldledger.operators.lists import ReferenceLookup
from fieldledger.operators.reports import compute_abundance_index
from fieldledger.sources.scratch import resolve_output_folder
from fieldledger.sources.tables import Tables


def predict_review_outcome(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each sighting's acceptance probability from past reviews, so that doubtful ones are reviewed first."""
    dated_sightings = Tables(spark, data_dir).occurrence_staging.where(
        "date_min IS NOT NULL"
    )
    training, scoring = split_train_and_scoring(
        dated_sightings,
        "import_valid IS NULL",
        "import_valid IS NOT NULL",
        EVERY_FIFTH_DAY,
    )
    return _train_and_score(acceptance, training, scoring, out_dir)


def predict_missing_habitat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict missing habitats, training on the sightings whose habitat is in the reference table."""
    tables = Tables(spark, data_dir)
    habitat_lookup = ReferenceLookup(tables, ["cd_hab"])
    dated_sightings = habitat_lookup.joined(
        tables.occurrence_staging.where("date_min IS NOT NULL")
    )
    training, scoring = split_train_and_scoring(
        dated_sightings,
        "cd_hab IS NULL",
        habitat_lookup.is_listed("cd_hab"),
        EVERY_FIFTH_DAY,
    )
    return _train_and_score(habitats, training, scoring, out_dir)


def impute_transect_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing transect counts from taxon, season, weather and site."""
    rows_with_taxon = Tables(spark, data_dir).transect_staging.where(
        "cd_nom IS NOT NULL"
    )
    training, scoring = split_train_and_scoring(
        rows_with_taxon, "effectif IS NULL", "effectif >= 1", EVERY_FIFTH_ROW
    )
    return _train_and_score(counts, training, scoring, out_dir)


def _train_and_score(
    model: ModuleType, training: DataFrame, scoring: DataFrame, out_dir: str | None
) -> DataFrame:
    model_dir = (resolve_output_folder(training.sparkSession, out_dir) / "model").path
    model.train(training, model_dir)
    return model.score(scoring, model_dir, "split")


def fit_abundance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each taxon's annual growth factor, controlling for transect effects and sampling effort."""
    return fit_trends(compute_abundance_index(Tables(spark, data_dir).transect_staging))
