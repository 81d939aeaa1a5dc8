"""Naive Bayes classifier that predicts a sighting's habitat from its dataset, taxon, grid squares and altitude.

The model is a table with one row per feature value, mapping the habitats seen with that value to their
log-likelihood ratios. Training is one aggregation, and scoring is one lookup join per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.shapes import first_vertex, is_usable
from fieldledger.operators.joins import attach, look_up
from fieldledger.sources.scratch import materialize

FEATURE_EXPRESSIONS = {
    "dataset": "id_dataset",
    "taxon": "cd_nom",
    **{
        f"square_{cell_size}": f"concat(floor(p.x / {cell_size}), ' ', floor(p.y / {cell_size}))"
        for cell_size in (1_000, 4_000)
    },
    "altitude": "floor(altitude_min / 100)",
}
# Constant feature present on every row. Holds each habitat's log prior.
PRIOR = "prior"
# Number of rows a feature value needs before it outweighs the class priors.
SMOOTHING = 5.0


def train(sightings: DataFrame, model_dir: str) -> None:
    """Fit the model on sightings with a known ``cd_hab`` and save it."""
    features_df = (
        _select_features(sightings, "cd_hab")
        .unpivot("cd_hab", [PRIOR, *FEATURE_EXPRESSIONS], "cue", "value")
        .where("value IS NOT NULL")
    )
    counts_df = materialize(features_df.groupBy("cue", "value", "cd_hab").count())
    # The prior has just one row per listed habitat.
    class_counts_df = counts_df.where(F.col("cue") == PRIOR)
    priors_df = class_counts_df.selectExpr(
        "cd_hab", "count / sum(count) OVER (PARTITION BY cue) AS share"
    )
    weight = f"IF(cue = '{PRIOR}', ln(share), log1p(count / ({SMOOTHING!r}D * share)))"
    evidence = F.expr(
        f"map_from_entries(collect_list(struct(cd_hab, {weight}))) AS evidence"
    )
    model_df = (
        attach(counts_df, priors_df, "cd_hab", "inner", spread_by="value")
        .groupBy("cue", "value")
        .agg(evidence)
    )
    model_df.write.parquet(model_dir)


def score(sightings: DataFrame, model_dir: str, *keep: str) -> DataFrame:
    """Score sightings with the saved model, returning ``fid``, the ``keep`` columns and ``predicted_hab``.

    The prediction is null only if the model contains no habitats.
    """
    model_df = sightings.sparkSession.read.parquet(model_dir)
    features_df = _select_features(sightings, "fid", *keep)
    for feature in FEATURE_EXPRESSIONS:
        features_df = look_up(
            features_df,
            model_df.where(F.col("cue") == feature).selectExpr(
                f"value AS {feature}", f"evidence AS by_{feature}"
            ),
            feature,
        )
    log_priors = (
        model_df.where(F.col("cue") == PRIOR)
        .select(F.sort_array(F.map_entries("evidence")))
        .scalar()
    )
    log_score = " + ".join(
        [
            "habitat.value",
            *(
                f"coalesce(by_{feature}[habitat.key], 0)"
                for feature in FEATURE_EXPRESSIONS
            ),
        ]
    )
    best_habitat = f"array_max(transform(habitats, habitat -> struct({log_score} AS total, habitat.key AS id)))"
    return features_df.withColumn("habitats", log_priors).selectExpr(
        "fid", *keep, f"{best_habitat}.id AS predicted_hab"
    )


def _select_features(sightings: DataFrame, *keep: str) -> DataFrame:
    with_point_df = sightings.withColumn(
        "p", F.when(is_usable("geom_local"), first_vertex("geom_local"))
    )
    return with_point_df.selectExpr(
        *keep,
        f"'any' AS {PRIOR}",
        *(f"string({expr}) AS {name}" for name, expr in FEATURE_EXPRESSIONS.items()),
    )
