"""Logistic regression that predicts whether a sighting will be marked valid from observer and data entry features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.sources.scratch import materialize

# All features are categorical, so a null or unseen value is just a category without a learned weight.
FEATURE_EXPRESSIONS = {
    "digitiser": "id_digitiser",
    "first_observer": "get(observers, 0)",
    "team_size": "least(coalesce(array_size(observers), -1), 3)",
    "device": "meta_device_entry",
    "shape_type": "concat(geom_local.type, geom_local.srid)",
    "has_hour": "date_min != date(date_min)",
    "count_magnitude": "floor(log2(count_max + 1D))",
}

NUM_HASHED_FEATURES = 1 << 15
# Precision of the Gaussian prior on the weights (L2 regularization). Shrinks people with few rows towards the mean.
PRIOR_PRECISION = 10.0
MAX_ITERATIONS = 30


def train(sightings: DataFrame, model_dir: str) -> None:
    """Fit the model with ``import_valid`` as the label and save it."""
    # Aggregate identical examples into weighted rows so that each iteration scans far less data.
    labelled_df = _select_features(sightings, "double(import_valid) AS label")
    examples_df = labelled_df.groupBy("label", *FEATURE_EXPRESSIONS).agg(
        F.count("*").alias("weight")
    )
    # Add one featureless example per class so that the fit is defined for single-class or empty input.
    dummy_df = sightings.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    examples_df = materialize(
        examples_df.unionByName(dummy_df, allowMissingColumns=True)
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / examples_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    regression.fit(_hash_features(examples_df, NUM_HASHED_FEATURES)).save(model_dir)


def score(sightings: DataFrame, model_dir: str, *keep: str) -> DataFrame:
    """Score sightings with the saved model, returning ``fid``, the ``keep`` columns and ``p_valid``."""
    model = LogisticRegressionModel.load(model_dir)
    scored_df = model.transform(
        _hash_features(_select_features(sightings, "fid", *keep), model.numFeatures)
    )
    return scored_df.select(
        "fid", *keep, vector_to_array(F.col("probability"))[1].alias("p_valid")
    )


def _select_features(sightings: DataFrame, *keep: str) -> DataFrame:
    return sightings.selectExpr(
        *keep,
        *(
            f"coalesce(string({expr}), '?') AS {name}"
            for name, expr in FEATURE_EXPRESSIONS.items()
        ),
    )


def _hash_features(features_df: DataFrame, size: int) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features", numFeatures=size
    ).transform(features_df)
