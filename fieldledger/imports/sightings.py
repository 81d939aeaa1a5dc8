"""Import sightings into a store of surveys, survey observers, occurrences and countings.

The validated rows are checkpointed as a batch step, and all ids are derived from them and from earlier batches.
A restarted batch therefore assigns the same ids in the tables it has yet to write.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.keys import hash_key
from fieldledger.functions.projection import reproject_to_wgs84
from fieldledger.functions.workflow import (
    is_imported,
    is_pending,
    is_waiting,
    observers_or_digitiser,
    team,
)
from fieldledger.imports.ledger import LEDGER, REJECTS, STAGING, get_new_rejects, unseen
from fieldledger.operators import sightings
from fieldledger.operators.joins import (
    attach,
    join_in_runs,
    salted_join,
    prevent_large_broadcast,
    size_aware_join,
)
from fieldledger.operators.lineage import (
    resolve_fid_claims,
    link_survey_ids,
    collect_sorted_fids,
    occurrence_claims,
)
from fieldledger.operators.numbering import largest_ids
from fieldledger.operators.people import resolve_team_names, with_team
from fieldledger.operators.spatial.audit import is_suspect
from fieldledger.operators.spatial.repair import apply_repairs, find_repairs
from fieldledger.operators.spatial.segments import (
    find_common_shapes,
    deduplicate_shapes,
    transform_with_shape_keys,
)
from fieldledger.operators.spatial.terrain import (
    Terrain,
    fill_from_terrain,
    needs_range,
)
from fieldledger.operators.synthesis import (
    build_synthesis,
    build_new_records,
    filter_referenced_surveys,
    with_valid_name,
)
from fieldledger.operators.updates import (
    find_new_rows,
    append_rows,
    conform_to_schema,
    update_from,
    transform_subset,
    update_where,
)
from fieldledger.operators.validation import (
    validate_new_sightings,
    get_valid_rows,
    get_quarantined_rows,
    enforce_error_mode,
)
from fieldledger.schemas import (
    COUNTING_FIELDS,
    INPUT_TABLES,
    OCCURRENCE_FIELDS,
    OCCURRENCE_STAGING,
    STORED_COUNTING,
)
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize
from fieldledger.sources.store import (
    BATCH_COLUMN,
    Batch,
    TableBuilder,
    Store,
    StoreMismatchError,
)
from fieldledger.sources.tables import Tables

# Columns that an import writes back to staging.
_WRITE_BACK_COLUMNS = [
    "id_releve",
    "id_occurrence",
    "id_counting",
    "altitude_min",
    "altitude_max",
    "date_import",
]
# Schema of a ledger entry. Two columns apply to shared occurrences, and the last three to resumed imports.
_LEDGER_SCHEMA = {
    **dict.fromkeys(
        [
            "fid",
            "id_releve",
            "id_occurrence",
            "id_counting",
            "survey_fid",
            "survey_rows",
        ],
        "bigint",
    ),
    **{
        name: OCCURRENCE_STAGING[name]
        for name in ("altitude_min", "altitude_max", "date_import", "nom_cite")
    },
    "occurrence_fid": "bigint",
    "n_countings": "bigint",
    "stored_occurrence": "bigint",
    "counting_added": "boolean",
    "observers_missing": "bigint",
}
# Backup columns that preserve the original altitudes of a validated row.
_RAW_ALTITUDE_COLUMNS = {"altitude_min": "typed_min", "altitude_max": "typed_max"}
# Columns needed to group validated rows into surveys and assign ids.
_NUMBERING_FIELDS = (
    "row_no",
    "fid",
    "survey_key",
    "date_min",
    "date_max",
    "observers_txt",
    "names",
)
# Columns that a sighting still needs once its survey is resolved.
_ROW_FIELDS = (
    *(
        "fid",
        "id_digitiser",
        "observers",
        "presence",
        "altitude_min",
        "altitude_max",
        "date_import",
    ),
    *OCCURRENCE_FIELDS,
    *COUNTING_FIELDS,
)


class ExistingTables(NamedTuple):
    """The contents of a store before its first import, with observers and countings as array columns."""

    surveys: DataFrame
    occurrences: DataFrame

    def tables(self) -> dict[str, TableBuilder]:
        return {
            "surveys": lambda: _with_wgs84_geometry(
                self.surveys.selectExpr(*sightings.SURVEY_COLUMNS)
            ),
            "survey_observers": lambda: sightings.explode_observers(self.surveys),
            "occurrences": lambda: self.occurrences.selectExpr(
                *sightings.OCCURRENCE_COLUMNS
            ),
            "countings": lambda: sightings.explode_countings(self.occurrences).drop(
                "counting_no"
            ),
        }


def read_input_tables(read_table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Read a store in the job input layout, with observers nested in surveys and countings in occurrences.

    Tables that already have their array column skip the shuffle needed to rebuild it.
    """

    def nest_children(
        parent_table: str,
        child_table: str,
        join_key: str,
        element_expr: str,
        array_col: str,
    ) -> DataFrame:
        if array_col in (parent_df := read_table(parent_table)).columns:
            return parent_df
        arrays_df = (
            read_table(child_table)
            .groupBy(join_key)
            .agg(F.expr(f"sort_array(collect_list({element_expr})) AS {array_col}"))
        )
        if "team" in parent_df.columns:
            return _with_observers(parent_df, arrays_df)
        return size_aware_join(parent_df, arrays_df, join_key).withColumn(
            array_col, F.coalesce(array_col, F.array())
        )

    counting_expr = f"struct({', '.join(STORED_COUNTING)})"
    tables = {
        "stored_surveys": nest_children(
            "surveys", "survey_observers", "id_releve", "id_role", "observers"
        ),
        "stored_occurrences": nest_children(
            "occurrences", "countings", "id_occurrence", counting_expr, "countings"
        ),
    }
    return {name: df.selectExpr(*INPUT_TABLES[name]) for name, df in tables.items()}


def _with_observers(surveys: DataFrame, observers: DataFrame) -> DataFrame:
    """Add ``observers`` to surveys. Most new surveys only have their first row's ``team``, so only the rest are updated."""
    team_sizes = prevent_large_broadcast(
        surveys.selectExpr("id_releve", "size(team) AS n_known")
    )
    updates_df = (
        size_aware_join(observers, team_sizes, "id_releve", "inner")
        .where("size(observers) > n_known")
        .drop("n_known")
    )
    target_df = surveys.withColumnRenamed("team", "observers")
    return update_from(
        target_df,
        materialize(updates_df),
        ["id_releve"],
        row_id="id_releve",
        only=F.lit(True),
    )


def bootstrap_store(
    batch: Batch, existing: ExistingTables
) -> dict[str, DataFrame] | None:
    """Copy the existing tables into a new store and return them. On later runs, verify they match it as of some batch."""
    store = batch.store
    if not store.last_batch:
        return batch.inherit(existing.tables())
    checksums = []
    for name, build in existing.tables().items():
        source_df = build().drop("geom_4326")
        checksum = (
            F.xxhash64(*source_df.columns).cast("decimal(38, 0)").alias("checksum")
        )
        checksums += [
            source_df.select(F.lit(-1).alias(BATCH_COLUMN), checksum),
            store.read(name).select(BATCH_COLUMN, checksum),
        ]
    batch_sums = {
        batch_id: int(total)
        for batch_id, total in append_rows(*checksums)
        .groupBy(BATCH_COLUMN)
        .sum("checksum")
        .collect()
    }
    if batch_sums.get(-1, 0) not in accumulate(
        batch_sums.get(batch_id, 0) for batch_id in range(store.last_batch + 1)
    ):
        raise StoreMismatchError(
            f"The stored surveys or occurrences have changed since they were copied to {store.root.path}; "
            "use import_into_live_store, or a new output folder"
        )


def import_sightings(
    batch: Batch,
    staging: DataFrame,
    lookups: Tables,
    run_date: datetime.date,
    ledger: DataFrame | None,
    on_error: str = "quarantine",
    existing: ExistingTables | None = None,
    write_staging: bool = True,
    share_occurrences: bool = False,
    terrain: Terrain | None = None,
) -> dict[str, DataFrame]:
    """Import the waiting staging rows that are not in ``ledger``, and return the tables written by the batch.

    The returned DataFrames are only valid for the lifetime of the batch. Unshared occurrences include their ``countings``.
    Surveys include the ``team`` of their first row.
    """
    store = batch.store
    unprocessed_df = unseen(staging.where(is_waiting()), ledger)
    # Deduplicate geometries once for both the terrain lookup and the geometry repairs.
    candidates_df = unprocessed_df.where(needs_range() | is_suspect("geom_local"))
    agg_exprs = F.bool_or(needs_range()).alias("needs_range"), F.count("*").alias(
        "n_rows"
    )
    shapes, terrain_model, teams, max_ids = run_concurrently(
        batch.spark,
        lambda: materialize(
            deduplicate_shapes(candidates_df, "geom_local", *agg_exprs)
        ),
        lambda: terrain or Terrain(lookups.terrain_cells),
        lambda: resolve_team_names(unprocessed_df, lookups.persons),
        lambda: get_max_ids(store, existing),
    )

    def validate() -> DataFrame:
        """Fill altitudes before validating, to also catch an input bound that contradicts a terrain-derived one."""
        raw_df = unprocessed_df.withColumns(
            {
                backup_col: F.col(name)
                for name, backup_col in _RAW_ALTITUDE_COLUMNS.items()
            }
        )
        checked_df = validate_new_sightings(
            fill_from_terrain(raw_df, terrain_model, shapes.where("needs_range")),
            lookups,
        )
        keyed_df = with_team(checked_df, teams).withColumn(
            "survey_key", sightings.survey_key("names")
        )
        metadata_cols = {
            "run_date": F.lit(run_date),
            "row_no": F.monotonically_increasing_id(),
        }
        return keyed_df.drop("team", "n_unnamed").withColumns(metadata_cols)

    def validate_and_assign_ids() -> tuple[DataFrame, DataFrame]:
        validated_df, common_shapes = run_concurrently(
            batch.spark,
            lambda: batch.step("judged", validate),
            lambda: find_common_shapes(shapes),
        )
        enforce_error_mode(
            get_quarantined_rows(validated_df).select("fid", "reasons"), on_error
        )
        valid_df = (
            get_valid_rows(validated_df)
            .withColumn("date_import", F.col("run_date"))
            .drop("run_date", *_RAW_ALTITUDE_COLUMNS.values())
        )
        return get_quarantined_rows(validated_df), _assign_ids(
            valid_df, lookups.taxa, max_ids, share_occurrences, common_shapes
        )

    (rejects, rows_with_ids), repairs = run_concurrently(
        batch.spark,
        validate_and_assign_ids,
        lambda: find_repairs(shapes, "shape", are_distinct=True),
    )
    repaired_df = _apply_geometry_repairs(
        sightings.with_survey_fields(rows_with_ids), repairs
    )
    rows, synthesis_rows = (
        sightings.fill_occurrence_defaults(df.drop("fids"), lookups.taxa)
        for df in (rows_with_ids, repaired_df)
    )
    builders = get_row_table_builders(rows, share_occurrences)
    builders["surveys"] = lambda: build_survey_table(
        repaired_df.where("fids IS NOT NULL")
    )
    builders["synthesis"] = lambda: with_valid_name(
        build_new_records(None, synthesis_rows), lookups.taxa
    )
    builders[REJECTS] = lambda: get_new_rejects(
        store, rejects.selectExpr(*OCCURRENCE_STAGING, "reasons")
    )
    builders[LEDGER] = lambda: conform_to_schema(rows, _LEDGER_SCHEMA)
    if write_staging:
        builders[STAGING] = lambda: _merge_processed_rows(
            staging, rows_with_ids, rejects, ledger
        )
    outputs = batch.append_all(builders)
    outputs["surveys"] = sightings.to_survey_records(
        repaired_df.where("fids IS NOT NULL"), team().alias("team")
    )
    if not share_occurrences:
        outputs["occurrences"] = sightings.occurrence_records(
            rows, F.array(sightings.counting()).alias("countings")
        )
    return outputs


def _assign_ids(
    valid_df: DataFrame,
    taxa: DataFrame,
    after: dict[str, int],
    share_occurrences: bool,
    common_shapes: DataFrame | None,
) -> DataFrame:
    """Assign ids to the rows, and add each survey's ``fids`` to one of its rows.

    Ids are computed on a narrow projection, so full rows are shuffled only once for all store tables.
    The ``common_shapes``, such as site boundaries, are excluded from that shuffle.
    """
    keys_df = valid_df.select(*_NUMBERING_FIELDS)
    shared_by = ["content"] if share_occurrences else []
    if share_occurrences:
        content_hash = hash_key(*OCCURRENCE_FIELDS).alias("content")
        keys_df = materialize(
            sightings.fill_occurrence_defaults(valid_df, taxa).select(
                *_NUMBERING_FIELDS, content_hash
            )
        )
    _, ids_df = assign_sighting_ids(
        keys_df, after, ["row_no", "fid", *shared_by], shared_by, whole_surveys=False
    )
    first_rows = (
        ids_df.where("fid = survey_fid")
        .groupBy("id_releve")
        .agg(F.min("row_no").alias("row_no"))
    )
    lineage, ids_df = with_fids(first_rows, ids_df).drop("id_releve"), ids_df.drop(
        "fid", *shared_by
    )
    payload_df = valid_df.drop(
        "id_releve", "id_occurrence", "id_counting", "survey_key"
    )
    joined_df = transform_with_shape_keys(
        payload_df,
        "geom_local",
        common_shapes,
        lambda df: join_in_runs(df, "row_no", ids_df, lineage),
    )
    return materialize(joined_df.drop("row_no"))


def _apply_geometry_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Look up geometry repairs once per survey, and propagate only the repaired geometries to its rows."""
    candidates_df = rows.where(F.isnotnull("fids") & is_suspect("geom_local")).select(
        "id_releve", "geom_local"
    )
    repaired_df = apply_repairs(candidates_df, repairs, spread_by="id_releve").where(
        "fault IS NOT NULL"
    )
    return update_from(
        rows,
        materialize(repaired_df.select(*candidates_df.columns)),
        ["id_releve"],
        only=F.lit(True),
    )


def get_max_ids(store: Store, existing: ExistingTables | None = None) -> dict[str, int]:
    """Return the maximum survey, occurrence and counting ids in use."""
    tables_by_id_col = {
        "id_releve": "surveys",
        "id_occurrence": "occurrences",
        "id_counting": "countings",
    }
    id_sources = [
        (id_col, store.read(table_name))
        for id_col, table_name in tables_by_id_col.items()
    ]
    if existing:
        id_sources += zip(
            tables_by_id_col,
            (*existing, sightings.explode_countings(existing.occurrences)),
        )
    return largest_ids(id_sources)


def assign_sighting_ids(
    valid_df: DataFrame,
    after: dict[str, int],
    keep: Sequence[str],
    shared_by: Sequence[str] = (),
    whole_surveys: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Group rows by ``survey_key``; return the surveys with ids, and the rows' ``keep`` columns with all three ids.

    If ``shared_by`` is given, rows of a survey with equal values in those columns share an occurrence.
    If ``whole_surveys`` is false, the surveys include only the columns needed to assign ids.
    """
    survey_cols = (
        ["*"]
        if whole_surveys
        else ["survey_key", "survey_fid", "survey_rows", "date_min"]
    )
    surveys = sightings.number_surveys(
        sightings.group_into_surveys(valid_df).select(*survey_cols), after["id_releve"]
    )
    survey_ids = surveys.select(
        "survey_key", "id_releve", "survey_fid", "survey_rows"
    ).hint("merge")
    joined_df = salted_join(
        valid_df.selectExpr("survey_key", *keep), survey_ids, "survey_key"
    ).drop("survey_key")
    if shared_by:
        return surveys, materialize(
            sightings.assign_shared_occurrence_ids(joined_df, after, shared_by)
        )
    # With one counting per occurrence, both ids are assigned in the same order.
    id_counting = F.col("id_occurrence") - after["id_occurrence"] + after["id_counting"]
    rows = sightings.number_occurrences(joined_df, after["id_occurrence"])
    return surveys, rows.withColumns(
        {"id_counting": id_counting, "counting_no": F.lit(1)}
    )


def get_row_table_builders(
    rows: DataFrame, share_occurrences: bool = False
) -> dict[str, TableBuilder]:
    """Return builders for the store's non-spatial tables, given rows with assigned ids."""
    build_occurrences = (
        sightings.shared_occurrence_records
        if share_occurrences
        else sightings.occurrence_records
    )
    return {
        "survey_observers": lambda: sightings.survey_observers(rows),
        "occurrences": lambda: build_occurrences(rows),
        "countings": lambda: sightings.to_counting_records(rows),
    }


def with_fids(surveys: DataFrame, rows: DataFrame) -> DataFrame:
    return size_aware_join(surveys, collect_sorted_fids(rows), "id_releve")


def build_survey_table(surveys: DataFrame) -> DataFrame:
    """Convert surveys with ids, ``fids`` and geometries to the store's schema."""
    return _with_wgs84_geometry(sightings.to_survey_records(surveys))


def _with_wgs84_geometry(surveys: DataFrame) -> DataFrame:
    return surveys.withColumn("geom_4326", reproject_to_wgs84("geom_local"))


def _merge_processed_rows(
    staging: DataFrame, rows: DataFrame, rejects: DataFrame, ledger: DataFrame | None
) -> DataFrame:
    """Replace the waiting staging rows with the imported rows and the rejects, which keep their original values."""
    if ledger is not None:
        staging = _write_back_to_staging(staging, None, ledger)
    imported_df = rows.withColumn("observers", observers_or_digitiser())
    raw_rejects = rejects.withColumns(
        {name: F.col(backup_col) for name, backup_col in _RAW_ALTITUDE_COLUMNS.items()}
    )
    columns = dict.fromkeys([*staging.columns, "id_counting"])
    return append_rows(staging.where(~is_waiting()), imported_df, raw_rejects).select(
        *columns
    )


def _write_back_to_staging(
    staging: DataFrame, rows: DataFrame | None, ledger: DataFrame | None
) -> DataFrame:
    """Update staging with the ids and dates of all imported rows. Rows with an import date only get a counting id."""
    if ledger is not None:
        undated_fids = prevent_large_broadcast(
            staging.where(~is_imported()).select("fid")
        )
        staging = update_from(
            staging,
            _find_missing_counting_ids(staging, ledger),
            ["fid"],
            only=is_imported(),
        )
        ledger = materialize(
            ledger.select("fid", *_WRITE_BACK_COLUMNS).join(
                undated_fids, "fid", "left_semi"
            )
        )
    updates_df = append_rows(ledger, rows).selectExpr(
        "fid", *_WRITE_BACK_COLUMNS, "true AS _is_taken"
    )
    merged_df = update_from(staging, updates_df, ["fid"], only=~is_imported())
    return update_where(
        merged_df, F.col("_is_taken"), {"observers": observers_or_digitiser()}
    ).drop("_is_taken")


def _find_missing_counting_ids(staging: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ``(fid, id_counting)`` pairs from earlier batches that are missing from staging."""
    pairs = ledger.select("fid", "id_counting")
    if "id_counting" not in staging.columns:
        return pairs
    return materialize(
        find_new_rows(pairs, prevent_large_broadcast(staging), pairs.columns)
    )


def resume_sightings(
    batch: Batch,
    staging: DataFrame,
    existing: ExistingTables,
    taxa: DataFrame,
    run_date: datetime.date,
) -> None:
    """Finish importing the pending rows whose survey is already stored, inserting only the missing records."""
    store = batch.store
    ledger = store.read(LEDGER)
    stored_tables = {
        name: append_rows(build(), store.read(name))
        for name, build in existing.tables().items()
    }

    def resolve_pending_ids() -> DataFrame:
        pending_df = unseen(staging.where(is_pending()), ledger).withColumn(
            "date_import", F.lit(run_date)
        )
        rows = batch.step(
            "traced",
            lambda: _with_import_progress(
                pending_df, existing, stored_tables["countings"]
            ),
        )
        max_ids = get_max_ids(store, existing)
        assign_occurrence_ids = partial(
            sightings.number_occurrences, after=max_ids["id_occurrence"]
        )
        assign_counting_ids = partial(
            sightings.number_countings, after=max_ids["id_counting"]
        )
        rows = transform_subset(rows, F.isnull("id_occurrence"), assign_occurrence_ids)
        return transform_subset(rows, F.col("counting_added"), assign_counting_ids)

    rows, _ = run_concurrently(
        batch.spark, resolve_pending_ids, lambda: bootstrap_store(batch, existing)
    )
    new_occurrences = sightings.fill_occurrence_defaults(
        rows.where("stored_occurrence IS NULL"), taxa
    )
    observers = sightings.survey_observers(rows)
    batch.append_all(
        {
            "survey_observers": lambda: find_new_rows(
                observers, stored_tables["survey_observers"], observers.columns
            ),
            "occurrences": lambda: sightings.occurrence_records(new_occurrences),
            "countings": lambda: sightings.to_counting_records(
                rows.where("counting_added")
            ),
            "synthesis": lambda: _build_resumed_synthesis(
                rows, new_occurrences, existing, taxa
            ),
            LEDGER: lambda: conform_to_schema(rows, _LEDGER_SCHEMA),
            STAGING: lambda: _write_back_to_staging(staging, rows, ledger),
        }
    )


def _build_resumed_synthesis(
    rows: DataFrame,
    new_occurrences: DataFrame,
    existing: ExistingTables,
    taxa: DataFrame,
) -> DataFrame:
    """Build synthesis records for the added countings. Countings of a stored occurrence use its taxon and survey."""
    countings_agg = F.sort_array(F.collect_list(sightings.counting())).alias(
        "countings"
    )
    new_countings = materialize(
        rows.where("counting_added").groupBy("id_occurrence").agg(countings_agg)
    )
    all_occurrences = append_rows(
        existing.occurrences.drop("countings"),
        sightings.occurrence_records(new_occurrences),
    )
    occurrences = materialize(all_occurrences.join(new_countings, "id_occurrence"))
    return build_synthesis(
        filter_referenced_surveys(occurrences, existing.surveys), occurrences, taxa
    )


def _with_import_progress(
    pending_df: DataFrame, existing: ExistingTables, countings: DataFrame
) -> DataFrame:
    """Return the rows that have a stored survey, annotated with their progress in the interrupted import."""
    projected_df = pending_df.selectExpr("id_releve", "id_occurrence", *_ROW_FIELDS)
    teams = existing.surveys.selectExpr(
        "id_releve", "coalesce(observers, array()) AS stored_team"
    )
    rows = (
        link_survey_ids(projected_df, existing.surveys)
        .select(*projected_df.columns)
        .where("id_releve IS NOT NULL")
    )
    rows = rows.join(
        resolve_fid_claims(occurrence_claims(existing.occurrences), "id_occurrence"),
        "fid",
        "left",
    )
    rows = attach(rows, teams, "id_releve", "inner")
    stored_ids = existing.occurrences.selectExpr(
        "id_occurrence", "id_occurrence AS own"
    )
    rows = attach(rows, stored_ids, "id_occurrence", like=projected_df)
    ids_with_countings = countings.selectExpr(
        "id_occurrence AS stored_occurrence", "true AS is_counted"
    ).distinct()
    rows = rows.withColumn("stored_occurrence", F.coalesce("own", "claimant"))
    rows = attach(
        rows,
        ids_with_countings,
        "stored_occurrence",
        like=projected_df.selectExpr("id_occurrence AS stored_occurrence"),
    )
    return rows.select(
        *_ROW_FIELDS,
        "id_releve",
        F.col("stored_occurrence").alias("id_occurrence"),
        "stored_occurrence",
        F.isnull("is_counted").alias("counting_added"),
        F.array_size(F.array_except(team(), "stored_team"))
        .cast("bigint")
        .alias("observers_missing"),
    )
