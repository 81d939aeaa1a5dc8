"""Import manually entered species lists, which have labels instead of ids and a site instead of coordinates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.keys import hash_key
from fieldledger.functions.text import trim_to_null
from fieldledger.imports.ledger import LEDGER, REJECTS, STAGING, get_new_rejects
from fieldledger.imports.sightings import (
    get_max_ids,
    assign_sighting_ids,
    get_row_table_builders,
    build_survey_table,
    with_fids,
)
from fieldledger.operators.joins import look_up, get_shuffle_partitions
from fieldledger.operators.numbering import assign_ids, get_max_id
from fieldledger.operators.people import resolve_team_names, with_team
from fieldledger.operators.sheets import (
    LINE_KEY,
    deduplicate_lines,
    line_status,
    parse_cells,
    resolve_labels,
)
from fieldledger.operators.sightings import fill_occurrence_defaults
from fieldledger.operators.spatial.repair import apply_repairs, find_repairs
from fieldledger.operators.spatial.sites import select_main_sites
from fieldledger.operators.spatial.terrain import Terrain
from fieldledger.operators.synthesis import build_new_records, with_valid_name
from fieldledger.operators.taxonomy import crosswalk_taxa
from fieldledger.operators.updates import find_new_rows, conform_to_schema
from fieldledger.operators.validation import enforce_error_mode
from fieldledger.operators.vocabulary import TermDefaults, get_term_defaults
from fieldledger.schemas import INVENTORY_SHEETS, OCCURRENCE_STAGING
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize
from fieldledger.sources.store import Batch
from fieldledger.sources.tables import Tables

# Columns that group lines into surveys. Geometry and altitudes are determined by the dataset.
_SURVEY_COLUMNS = (
    "id_dataset",
    "id_digitiser",
    "date_min",
    "date_max",
    "place_name",
    "id_nomenclature_grp_typ",
    "observers",
)

# Ids are assigned later, and the site geometry, which can be large, is only joined at write time.
_BASE_STAGING_SCHEMA = {
    name: data_type
    for name, data_type in OCCURRENCE_STAGING.items()
    if name not in ("id_releve", "id_occurrence", "geom_local")
}


def import_inventory(
    batch: Batch,
    sheets: DataFrame,
    lookups: Tables,
    run_date: datetime.date,
    on_error: str = "quarantine",
) -> None:
    """Convert sheet lines that aren't in the store yet to staging rows and import them."""
    store = batch.store
    ledger = store.read(LEDGER)
    sites, defaults, max_ids = run_concurrently(
        batch.spark,
        lambda: batch.step("sites", lambda: select_main_sites(lookups.dataset_sites)),
        lambda: get_term_defaults(lookups.terms),
        lambda: get_max_ids(store) | {"fid": get_max_id(ledger, "fid")},
    )

    def validate_and_assign_fids() -> tuple[DataFrame, DataFrame]:
        new_lines = find_new_rows(deduplicate_lines(sheets), ledger, LINE_KEY)
        validated = batch.step(
            "judged", lambda: _validate_lines(new_lines, lookups, defaults, sites)
        )
        rejected = validated.where("status != 'imported'").select("typed.*", "status")
        enforce_error_mode(rejected.select(*LINE_KEY, "status"), on_error)
        return rejected, assign_ids(
            validated.where("status = 'imported'").drop("typed"),
            "fid",
            LINE_KEY,
            max_ids["fid"],
        )

    (rejects, valid_lines), altitudes, repairs = run_concurrently(
        batch.spark,
        validate_and_assign_fids,
        lambda: materialize(
            Terrain(lookups.terrain_cells).ranges(sites, "geom", "id_dataset")
        ),
        lambda: find_repairs(sites, "geom"),
    )
    staged = _to_staging_rows(
        look_up(valid_lines, altitudes, "id_dataset"), defaults, run_date
    )
    keyed = with_team(staged, resolve_team_names(staged, lookups.persons)).withColumn(
        "survey_key", hash_key(*_SURVEY_COLUMNS)
    )
    surveys, sightings = assign_sighting_ids(
        fill_occurrence_defaults(keyed, lookups.taxa),
        max_ids,
        keep=tuple(_BASE_STAGING_SCHEMA),
    )

    repaired_sites = apply_repairs(sites, repairs, "geom", spread_by="id_dataset")
    records = with_valid_name(
        build_new_records(surveys.withColumn("geom_local", F.lit(None)), sightings),
        lookups.taxa,
    )
    builders = get_row_table_builders(sightings)
    builders["surveys"] = lambda: build_survey_table(
        _join_site_geometry(with_fids(surveys, sightings), repaired_sites, "id_releve")
    )
    builders["synthesis"] = lambda: _join_site_geometry(
        records, repaired_sites, "id_occurrence"
    )
    builders[STAGING] = lambda: _join_site_geometry(sightings, sites, "fid").selectExpr(
        *OCCURRENCE_STAGING, "id_counting"
    )
    builders[REJECTS] = lambda: get_new_rejects(store, rejects, [*LINE_KEY, "status"])
    builders[LEDGER] = lambda: look_up(sightings, sites, "id_dataset").selectExpr(
        "source_import AS workbook",
        "id_import AS line_no",
        "fid",
        "id_dataset",
        "id_area",
        "cd_nom",
        "count_min",
        "count_max",
        "altitude_min",
        "altitude_max",
        "survey_rows AS survey_lines",
        "id_releve",
        "id_occurrence",
    )
    batch.append_all(builders)


def _join_site_geometry(df: DataFrame, sites: DataFrame, key: str) -> DataFrame:
    """Join each row to its dataset's geometry. The join makes rows much larger, so repartition first to avoid skew."""
    repartitioned = df.drop("geom_local").repartition(
        get_shuffle_partitions(df.sparkSession), key
    )
    return look_up(
        repartitioned,
        sites.selectExpr("id_dataset", "geom AS geom_local"),
        "id_dataset",
        spread_by=key,
    )


def _validate_lines(
    lines: DataFrame, lookups: Tables, defaults: TermDefaults, sites: DataFrame
) -> DataFrame:
    """Parse cells, resolve ids and add a ``status``. Rejected lines keep their raw cells in ``typed``."""
    lines = parse_cells(lines.withColumn("typed", F.struct(*INVENTORY_SHEETS)))
    lines = crosswalk_taxa(resolve_labels(lines, lookups, defaults), lookups.taxa)
    lines = look_up(
        lines, sites.select("id_dataset", "id_area"), "id_dataset", spread_by="line_no"
    )
    return lines.withColumn("status", line_status()).withColumn(
        "typed", F.expr("IF(status = 'imported', NULL, typed)")
    )


def _to_staging_rows(
    lines: DataFrame, defaults: TermDefaults, run_date: datetime.date
) -> DataFrame:
    staging_columns = {
        "source_import": F.col("workbook"),
        "id_import": F.col("line_no"),
        "date_min": F.col("date_min").cast("timestamp_ntz"),
        "date_max": F.col("date_max").cast("timestamp_ntz"),
        "altitude_min": F.col("lowest"),
        "altitude_max": F.col("highest"),
        "nom_cite": trim_to_null("taxon_name"),
        "observers": F.expr("IF(size(observers) > 0, observers, array(id_digitiser))"),
    }
    return conform_to_schema(
        lines.withColumns(staging_columns),
        _BASE_STAGING_SCHEMA,
        {**defaults, "import_valid": True, "date_import": run_date},
    )
