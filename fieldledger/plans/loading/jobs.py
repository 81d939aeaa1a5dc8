"""Jobs that ingest delivered files, species lists and reference data into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.shapes import vertex_count
from fieldledger.imports.deliveries import QUARANTINE, append_deliveries
from fieldledger.operators import vocabulary
from fieldledger.operators.lists import (
    REFERENCE_TABLE_KEYS,
    validate_reference_keys,
    find_reference_problems,
)
from fieldledger.operators.sheets import LINE_KEY, deduplicate_lines, parse_cells
from fieldledger.operators.updates import append_rows
from fieldledger.schemas import (
    INVENTORY_SHEETS,
    OCCURRENCE_STAGING_DEFAULTS,
    OCCURRENCE_STAGING_DESCRIPTIONS,
)
from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import resolve_output_folder
from fieldledger.sources.store import BATCH_COLUMN, INHERITED_BATCH, Store
from fieldledger.sources.tables import Tables


def _get_input_staging(
    tables: Tables, table_name: str, use_input: bool
) -> DataFrame | None:
    return (
        getattr(tables, table_name)
        if use_input and tables.folder.table(table_name).exists()
        else None
    )


def _with_column_comments(staging: DataFrame) -> DataFrame:
    descriptions = OCCURRENCE_STAGING_DESCRIPTIONS.items()
    return staging.select(
        *(
            F.col(name).alias(name, metadata={"comment": comment})
            for name, comment in descriptions
        )
    )


def load_occurrence_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries_dir: str | None = None,
    onto_input: bool = True,
) -> DataFrame:
    """Append delivered sighting files (from ``occurrence_deliveries`` by default) to the staging table in ``out_dir``.

    The table is seeded from the input staging table if it exists and ``onto_input`` is set. Each delivery is loaded once,
    and rows without a fid are assigned one above the current maximum. Missing flags and terms take their defaults. Rows
    with a value that can't be cast to its type are quarantined. Returns the status and main columns of every delivered row.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), "staging")
    table_name = "occurrence_staging"

    def apply_defaults(df: DataFrame) -> DataFrame:
        defaults = vocabulary.get_term_defaults(tables.terms)
        return _with_column_comments(
            vocabulary.apply_term_defaults(
                df.fillna(OCCURRENCE_STAGING_DEFAULTS), defaults
            )
        )

    deliveries = Folder(spark, deliveries_dir or f"{data_dir}/occurrence_deliveries")
    initial_staging = _get_input_staging(tables, table_name, onto_input)
    staging = append_deliveries(
        store,
        table_name,
        deliveries,
        initial_staging and _with_column_comments(initial_staging),
        apply_defaults,
    )
    quarantined = store.read(QUARANTINE).where(F.col("table_name") == table_name)
    loaded = staging.where(F.col(BATCH_COLUMN) != INHERITED_BATCH).select(
        "fid",
        F.lit("loaded").alias("status"),
        "import_valid",
        "presence",
        "id_dataset",
        "date_min",
        "date_max",
        "observers",
        "cd_nom",
        "count_min",
        "id_nomenclature_grp_typ",
        "id_nomenclature_sex",
        "comment",
        vertex_count("geom_local").alias("n_vertices"),
    )
    return append_rows(loaded, quarantined.selectExpr("fid", "'unreadable' AS status"))


def load_transect_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries_dir: str | None = None,
    onto_input: bool = True,
) -> DataFrame:
    """Append delivered transect files (from ``transect_deliveries`` by default) to the staging table in ``out_dir``.

    Loading is incremental, as in ``load_occurrence_files``. Columns are matched by name, so deliveries may reorder
    or omit them. Returns the main columns of every loaded row.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), "staging")
    table_name = "transect_staging"
    deliveries = Folder(spark, deliveries_dir or f"{data_dir}/transect_deliveries")
    staging = append_deliveries(
        store,
        table_name,
        deliveries,
        _get_input_staging(tables, table_name, onto_input),
    )
    return staging.where(F.col(BATCH_COLUMN) != INHERITED_BATCH).select(
        "fid",
        "transect",
        "annee",
        "num_passage",
        "visit_date_min",
        "tp",
        "os_1",
        "os_2",
        "hab_2",
        "visit_comment",
        "determiner",
        "cd_nom",
        "effectif",
        "id_observation",
        vertex_count("geom_local").alias("n_vertices"),
    )


def load_inventory_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the text cells of species lists into dates and counts, and report the cells that fail to parse.

    Lines with parse errors are also quarantined with their raw values.
    """
    lines = deduplicate_lines(Tables(spark, data_dir).inventory_sheets)
    lines = parse_cells(lines.withColumn("typed", F.struct(*INVENTORY_SHEETS)))
    quarantined = lines.where("bad_columns != ''").select("typed.*", "bad_columns")
    output_tables = resolve_output_folder(spark, out_dir).write_tables(
        {"inventory_lines": lines.drop("typed"), "quarantine": quarantined}
    )
    return output_tables["inventory_lines"].select(
        *LINE_KEY,
        "date_min",
        "date_max",
        "presence",
        "count_min",
        "count_max",
        "place_name",
        "bad_columns",
    )


def load_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each reference table as a temp view of the same name, and report entries that could break lookups.

    Fails if a table is missing or has a null or duplicate key.
    """
    reference_tables = Tables(spark, data_dir)
    reference_tables.require(REFERENCE_TABLE_KEYS)
    validate_reference_keys(reference_tables)
    for table_name in REFERENCE_TABLE_KEYS:
        getattr(reference_tables, table_name).createOrReplaceTempView(table_name)
    return find_reference_problems(reference_tables)


def apply_term_defaults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging with missing terms set to the default for their type, and return the defaulted values."""
    tables = Tables(spark, data_dir)
    staging = tables.occurrence_staging
    defaults = vocabulary.get_term_defaults(tables.terms)
    resolve_output_folder(spark, out_dir).table("occurrence_staging").write(
        vocabulary.apply_term_defaults(staging, defaults)
    )
    return vocabulary.find_defaulted_terms(staging, defaults)
