"""Summary reports on staging and the store, used for reviewing sightings and planning imports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.shapes import bbox_centre, is_usable
from fieldledger.functions.text import first_matching_case
from fieldledger.functions.workflow import is_draft, is_imported, is_pending, is_waiting
from fieldledger.operators.joins import attach, look_up
from fieldledger.operators.updates import append_rows
from fieldledger.schemas import SURVEY_FIELDS
from fieldledger.sources.scratch import materialize

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6% and are nearly exact at low cardinality.
_SKETCH_BITS = 15
# The rank error of a quantile is at most 1 / _QUANTILE_ACCURACY of the taxon's row count.
_QUANTILE_ACCURACY = 2_000


def build_unlinked_worklist(staging: DataFrame) -> DataFrame:
    """Return sightings not linked to an occurrence, with their ``state`` and map position."""
    state = first_matching_case(
        {
            "orphaned": is_imported(),
            "draft": is_draft(),
            "survey_linked": "id_releve IS NOT NULL",
        },
        otherwise="pending",
    )
    position = F.struct(*(bbox_centre("geom_local", axis).alias(axis) for axis in "xy"))
    unlinked = staging.where("id_occurrence IS NULL").withColumn(
        "position", F.when(is_usable("geom_local"), position)
    )
    return unlinked.select(
        "fid", "id_dataset", "cd_nom", state.alias("state"), "position.*"
    )


def summarize_import_progress(staging: DataFrame) -> DataFrame:
    """Count the rows in each import state per file, per dataset and overall."""
    state_conditions = {
        "n_imported": is_imported(),
        "n_draft": is_draft(),
        "n_started": is_pending() & ~is_waiting(),
        "n_waiting": is_waiting(),
    }
    per_taxon = staging.groupBy("id_dataset", "source_import", "cd_nom").agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in state_conditions.items()
        ),
        F.max("date_import").alias("last_import"),
    )
    measures = [
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_rows", *state_conditions)
        ),
        F.expr("count(DISTINCT cd_nom) AS n_taxa"),
        F.expr("max(last_import) AS last_import"),
    ]
    grains = {
        "file": ["id_dataset", "source_import"],
        "dataset": ["id_dataset"],
        "all": [],
    }
    return append_rows(
        *(
            per_taxon.groupBy(*group_columns)
            .agg(*measures)
            .selectExpr(f"'{grain}' AS grain", "*")
            for grain, group_columns in grains.items()
        )
    )


def build_species_lists(
    surveys: DataFrame,
    occurrences: DataFrame,
    taxa: DataFrame,
    terms: DataFrame,
    excluded_code: str = "PASS",
) -> DataFrame:
    """Aggregate observation dates and counts per dataset and taxon.

    Surveys whose grouping term has the code ``excluded_code`` are ignored.
    """
    excluded = terms.where(
        (F.col("mnemo_type") == "TYP_GRP") & (F.col("cd_nomenclature") == excluded_code)
    )
    excluded = excluded.selectExpr("id_nomenclature AS id_nomenclature_grp_typ")
    included_surveys = look_up(
        surveys, excluded, "id_nomenclature_grp_typ", "left_anti", spread_by="id_releve"
    )

    countings = occurrences.where("cd_nom IS NOT NULL").selectExpr(
        "id_releve",
        "cd_nom",
        "posexplode_outer(arrays_zip(countings.count_min, countings.count_max)) AS (position, counts)",
    )
    per_survey = countings.groupBy("id_releve", "cd_nom").agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS n_occurrences"),
        F.expr("sum(counts.count_min) AS total_min"),
        F.expr("sum(counts.count_max) AS total_max"),
    )
    survey_dates = included_surveys.select(
        "id_releve", "id_dataset", "date_min", "date_max"
    )
    measures = {
        "n_occurrences": F.sum("n_occurrences"),
        "n_surveys": F.count("*"),
        "first_seen": F.min("date_min"),
        "last_seen": F.max("date_max"),
        "total_min": F.sum("total_min"),
        "total_max": F.sum("total_max"),
    }
    species = attach(
        per_survey, survey_dates, "id_releve", "inner", spread_by="cd_nom"
    ).groupBy("id_dataset", "cd_nom")
    species = species.agg(*(measure.alias(name) for name, measure in measures.items()))
    with_names = look_up(
        species, taxa.select("cd_nom", "nom_valide"), "cd_nom", spread_by="id_dataset"
    )
    return with_names.select("id_dataset", "cd_nom", "nom_valide", *measures)


def find_new_taxon_cells(
    sightings: DataFrame,
    surveys: DataFrame,
    occurrences: DataFrame,
    cell_size: int = 10_000,
) -> DataFrame:
    """Return the grid cells in which the sightings would be the store's first record of a taxon."""
    key_columns = ["cd_nom", "cell_x", "cell_y"]

    def assign_grid_cells(df: DataFrame, *keep: str) -> DataFrame:
        cell_indices = (
            F.floor(bbox_centre("geom_local", axis) / cell_size).alias(f"cell_{axis}")
            for axis in "xy"
        )
        return df.where(is_usable("geom_local")).select(*keep, *cell_indices)

    candidates = assign_grid_cells(
        sightings.where("cd_nom IS NOT NULL"), "fid", "cd_nom"
    ).groupBy(*key_columns)
    candidates = candidates.agg(
        F.expr("count(*) AS n_rows"), F.expr("min(fid) AS first_fid")
    )
    known = attach(
        occurrences,
        assign_grid_cells(surveys, "id_releve"),
        "id_releve",
        "inner",
        spread_by="id_occurrence",
    )
    offsets = ", ".join(f"({dx}, {dy})" for dx in (-1, 0, 1) for dy in (-1, 0, 1))
    neighbour_counts = (
        known.select(*key_columns)
        .distinct()
        .selectExpr("*", f"inline(array({offsets})) AS (dx, dy)")
        .groupBy(
            "cd_nom",
            F.expr("try_add(cell_x, dx) AS cell_x"),
            F.expr("try_add(cell_y, dy) AS cell_y"),
        )
        .agg(
            F.expr("bool_or(dx = 0 AND dy = 0) AS is_known"),
            F.expr("int(count(*)) AS known_neighbours"),
        )
    )
    new_cells = candidates.join(neighbour_counts, key_columns, "left").where(
        "is_known IS NOT TRUE"
    )
    stored_taxa = occurrences.selectExpr("cd_nom", "true AS is_stored").distinct()
    return attach(new_cells, stored_taxa, "cd_nom", spread_by="first_fid").selectExpr(
        *key_columns,
        "n_rows",
        "first_fid",
        "coalesce(known_neighbours, 0) AS known_neighbours",
        "is_stored IS NULL AS new_to_store",
    )


def compute_abundance_index(transects: DataFrame) -> DataFrame:
    """Compute individuals per walk by transect, year and taxon, zero-filling surveyed years without the taxon."""
    visits = transects.where("transect IS NOT NULL AND visit_date_min IS NOT NULL")
    visits = visits.withColumn("visit_year", F.year("visit_date_min"))
    effort = visits.groupBy("transect", "visit_year").agg(
        F.expr("count(DISTINCT visit_date_min) AS n_walks")
    )
    counts = (
        visits.where("cd_nom IS NOT NULL AND effectif > 0")
        .groupBy("transect", "cd_nom", "visit_year")
        .agg(
            F.expr(
                "struct(count(DISTINCT visit_date_min) AS n_walks_seen, sum(effectif) AS total) AS seen"
            )
        )
    )
    # Both collected lists are bounded: at most one element per calendar year.
    years = effort.groupBy("transect").agg(
        F.expr("collect_list(struct(visit_year, n_walks)) AS years")
    )
    series = counts.groupBy("transect", "cd_nom").agg(
        F.expr("map_from_entries(collect_list(struct(visit_year, seen))) AS seen")
    )
    return (
        attach(series, years, "transect", "inner", spread_by="cd_nom")
        .selectExpr("transect", "inline(years)", "cd_nom", "seen")
        .selectExpr(
            "transect",
            "visit_year",
            "cd_nom",
            "n_walks",
            "coalesce(seen[visit_year].n_walks_seen, 0) AS n_walks_seen",
            "coalesce(seen[visit_year].total, 0) AS total",
        )
        .withColumn("per_walk", F.expr("total / n_walks"))
    )


def estimate_import_size(sightings: DataFrame) -> DataFrame:
    """Estimate the distinct surveys, terrain lookups and taxa per dataset. Only HyperLogLog sketches are shuffled."""
    # xxhash64 skips nulls, so hash a null indicator for each field as well.
    survey_hash_args = ", ".join(f"{name} IS NULL, {name}" for name in SURVEY_FIELDS)
    needs_terrain = (
        "geom_local IS NOT NULL AND (altitude_min IS NULL OR altitude_max IS NULL)"
    )
    keys = sightings.selectExpr(
        "id_dataset",
        f"xxhash64({survey_hash_args}) AS est_surveys",
        f"IF({needs_terrain}, xxhash64(geom_local), NULL) AS est_shapes",
        "cd_nom AS est_taxa",
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_BITS)).alias(name)
        for name in keys.columns[1:]
    )
    return keys.groupBy("id_dataset").agg(F.count("*").alias("n_rows"), *estimates)


def estimate_count_thresholds(staging: DataFrame) -> DataFrame:
    """Estimate the median and 99th percentile of each taxon's counts, and count the rows above the latter."""
    counts = staging.where(
        "cd_nom IS NOT NULL AND presence IS NOT TRUE AND count_max >= 0"
    )
    quantiles = F.percentile_approx("count_max", [0.5, 0.99], _QUANTILE_ACCURACY)
    # Approximate quantiles depend on row order, so materialize the thresholds before comparing rows against them.
    thresholds = materialize(
        counts.groupBy("cd_nom").agg(
            quantiles[0].alias("p50"), quantiles[1].alias("p99")
        )
    )
    return (
        attach(counts, thresholds, "cd_nom", "inner")
        .groupBy("cd_nom", "p50", "p99")
        .agg(
            F.expr("count(*) AS n_rows"), F.expr("count_if(count_max > p99) AS n_above")
        )
        .select("cd_nom", "n_rows", "p50", "p99", "n_above")
    )


def sample_drafts(
    staging: DataFrame, rows_per_dataset: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each dataset's drafts uniformly by selecting the rows with the smallest ``fid`` hashes.

    Spark applies the rank limit within each task before the shuffle, so the number of rows shuffled
    per task is bounded regardless of dataset size.
    """
    # Wrap the dataset id in a struct to make the join null-safe.
    drafts = staging.where(is_draft()).select(
        "fid", F.struct("id_dataset").alias("stratum")
    )
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(_sampling_hash(seed), "fid")
    )
    sampled = drafts.withColumn("draw_no", rank).where(
        F.col("draw_no") <= rows_per_dataset
    )
    stratum_sizes = drafts.groupBy("stratum").agg(F.count("*").alias("n_drafts"))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.id_dataset", "draw_no", "fid", "n_drafts"
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "fid")
