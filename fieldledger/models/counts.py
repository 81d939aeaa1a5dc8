"""Multiplicative Poisson model for the expected count of a taxon on a transect walk.

Factors are fitted sequentially. Each is the ratio of the observed count to the count expected from the previous
factors, shrunk towards 1 where data is sparse. The model is stored as one small table per factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import attach
from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import materialize

FACTORS = {
    "taxon": "cd_nom",
    "season": "struct(cd_nom, month(visit_date_min) AS month)",
    "temperature": "tp",
    "cloud": "cn",
    "wind": "vt",
    "site": "transect",
}
# Strength of each factor's gamma prior, as a pseudocount of individuals.
PRIOR_COUNT = 10

_RATIO_SQL = "(coalesce(sum(counted), 0) + {0}) / (coalesce(sum(expected), 0) + {0}) AS ratio".format(
    PRIOR_COUNT
)


def train(transects: DataFrame, model_dir: str) -> None:
    """Fit the model on rows with an observed count in ``effectif`` and save it."""
    model_folder = Folder(transects.sparkSession, model_dir)
    cells = _levels(transects, "effectif").groupBy(*FACTORS)
    cells = materialize(
        cells.agg(
            F.expr("min(fid) AS fid"),
            F.expr("sum(effectif) AS counted"),
            F.expr("double(count(*)) AS expected"),
        )
    )
    overall_mean = (
        (model_folder / "overall").write(cells.selectExpr(_RATIO_SQL)).first().ratio
    )
    scaled_df = cells.withColumn("expected", F.col("expected") * overall_mean)
    *leading_factors, last_factor = FACTORS
    for factor in leading_factors:
        scaled_df = _apply_factor_ratios(
            scaled_df,
            (model_folder / factor).write(
                scaled_df.groupBy(factor).agg(F.expr(_RATIO_SQL))
            ),
            factor,
            scaled_df,
        )
        scaled_df = materialize(scaled_df.drop(factor))
    (model_folder / last_factor).write(
        scaled_df.groupBy(last_factor).agg(F.expr(_RATIO_SQL))
    )


def score(transects: DataFrame, model_dir: str, *keep: str) -> DataFrame:
    """Score rows with the saved model, returning ``fid``, the ``keep`` columns and ``expected_count``."""
    read_parquet = transects.sparkSession.read.parquet
    levels_df = _levels(transects, *keep)
    scored_df = levels_df.withColumn(
        "expected", F.lit(read_parquet(f"{model_dir}/overall").first().ratio)
    )
    for factor in FACTORS:
        scored_df = _apply_factor_ratios(
            scored_df, read_parquet(f"{model_dir}/{factor}"), factor, levels_df
        )
    return scored_df.select("fid", *keep, F.col("expected").alias("expected_count"))


def _levels(transects: DataFrame, *keep: str) -> DataFrame:
    return transects.selectExpr(
        "fid", *keep, *(f"{expr} AS {name}" for name, expr in FACTORS.items())
    )


def _apply_factor_ratios(
    df: DataFrame, ratios_df: DataFrame, factor: str, like: DataFrame
) -> DataFrame:
    joined_df = attach(df, ratios_df, factor, like=like)
    return joined_df.withColumn(
        "expected", F.expr("expected * coalesce(ratio, 1)")
    ).drop("ratio")
