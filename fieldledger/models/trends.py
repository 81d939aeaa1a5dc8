"""Per-taxon yearly trends by Poisson regression, with mean ``n_walks * a * exp(b * year)`` and one ``a`` per transect.

For a given slope ``b``, the maximum likelihood estimate of each ``a`` has a closed form. This leaves one concave
profile log-likelihood in ``b`` per taxon, whose derivatives are sums over transects. Each Newton iteration updates
all taxa in one aggregation, so a taxon's transects are never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import attach
from fieldledger.operators.updates import transform_subset
from fieldledger.sources.scratch import materialize

MAX_SLOPE = 1.0
# Newton's method converges quadratically, so the error in the slope is far smaller than the last step size.
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def fit_trends(yearly_totals_df: DataFrame) -> DataFrame:
    """Estimate each taxon's ``yearly_factor``, ``exp(b)``, from yearly totals and effort per transect and taxon."""
    series_df = yearly_totals_df.groupBy("cd_nom", "transect").agg(
        F.expr("sum(total) AS total"),
        F.expr("sum(double(total) * visit_year) AS year_sum"),
        F.expr("min(visit_year) AS first_year"),
        F.expr("max(visit_year) AS last_year"),
        F.expr("sort_array(collect_list(struct(visit_year, n_walks))) AS efforts"),
    )
    series_df = materialize(series_df.where("first_year < last_year"))
    taxa_df = series_df.groupBy("cd_nom").agg(
        F.expr("count(*) AS n_transects"), F.expr("sum(total) AS n_individuals")
    )
    fits_df = taxa_df.selectExpr(
        "*",
        "0D AS slope",
        "double(NULL) AS low",
        "double(NULL) AS high",
        "true AS open",
    )

    for _ in range(MAX_ITERATIONS):
        fits_df = materialize(
            transform_subset(
                fits_df,
                F.col("open"),
                lambda unconverged_df: _apply_newton_step(unconverged_df, series_df),
            )
        )
        if fits_df.where("open").isEmpty():
            return fits_df.selectExpr(
                "cd_nom", "n_transects", "n_individuals", "exp(slope) AS yearly_factor"
            )
    raise ArithmeticError(f"Some trends did not settle in {MAX_ITERATIONS} steps")


def _apply_newton_step(fits_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Apply one Newton step, falling back to bisection if it would leave the ``(low, high)`` bracket."""
    newton_slope = f"slope + coalesce(try_divide(score, information), signum(score) * {2 * MAX_SLOPE!r}D)"
    bracketed_df = fits_df.join(
        _compute_derivatives(fits_df, series_df), "cd_nom"
    ).withColumns(
        {
            "low": F.expr("IF(score > 0, slope, low)"),
            "high": F.expr("IF(score < 0, slope, high)"),
            "target": F.expr(
                f"least({MAX_SLOPE!r}D, greatest({-MAX_SLOPE!r}D, {newton_slope}))"
            ),
        }
    )
    is_unconverged = f"abs(target - slope) > {CONVERGENCE_TOLERANCE!r}D"
    next_slope = f"IF({is_unconverged} AND (target <= low OR target >= high), (low + high) / 2, target)"
    return bracketed_df.withColumns(
        {"slope": F.expr(next_slope), "open": F.expr(is_unconverged)}
    ).select(*fits_df.columns)


def _compute_derivatives(fits_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Compute the log-likelihood's gradient (``score``) and negative second derivative (``information``) per taxon."""
    # Measure years from the endpoint with the largest exponent, keeping all exponents <= 0 to avoid overflow.
    year_offset = "(effort.visit_year - origin)"
    weight = f"effort.n_walks * exp(slope * {year_offset})"
    moments = f"""aggregate(efforts, array(0D, 0D, 0D), (sums, effort) ->
        array(sums[0] + {weight}, sums[1] + {weight} * {year_offset}, sums[2] + {weight} * {year_offset} * {year_offset}))"""
    mean = "moments[1] / moments[0]"
    return (
        attach(
            series_df,
            fits_df.select("cd_nom", "slope"),
            "cd_nom",
            "inner",
            spread_by="transect",
        )
        .withColumn("origin", F.expr("IF(slope > 0, last_year, first_year)"))
        .withColumn("moments", F.expr(moments))
        .groupBy("cd_nom")
        .agg(
            F.expr(f"sum(year_sum - double(total) * origin - total * {mean}) AS score"),
            F.expr(
                f"sum(total * greatest(moments[2] / moments[0] - pow({mean}, 2), 0)) AS information"
            ),
        )
    )
