"""Constraint validation for the staging tables.

Each validator adds a ``reasons`` column listing the row's violations as ``rule:column``. It is computed
per row, so valid and quarantined rows can be split without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.shapes import has_vertices, is_finite, is_usable
from fieldledger.functions.text import all_matching_cases, first_matching_case
from fieldledger.functions.workflow import is_imported, is_pending
from fieldledger.operators.joins import attach, prevent_large_broadcast
from fieldledger.operators.lists import REFERENCE_COLUMNS, ReferenceLookup
from fieldledger.operators.updates import append_rows, update_from
from fieldledger.schemas import LOCAL_SRID, TERM_COLUMNS
from fieldledger.sources.scratch import materialize
from fieldledger.sources.tables import Tables

REQUIRED_COLUMNS = (
    "id_dataset",
    "id_digitiser",
    "date_min",
    "cd_nom",
    "count_min",
    "count_max",
    *TERM_COLUMNS,
)
MAX_LABEL_LENGTH = 50
ERROR_MODES = ("quarantine", "fail")

# Each rule is a SQL expression or Column that is true on a violation. A null result passes.
Rules = dict[str, Column | str]

RANGE_RULES: Rules = {
    "range:altitude_max": "altitude_max < altitude_min",
    "range:date_max": "date_max < date_min",
    "range:count_min": "count_min < 0",
    "range:count_max": "count_max < 0 OR count_max < count_min",
}


class BadRowsError(ValueError):
    """Raised when rows violate constraints and the error mode is ``fail`` rather than ``quarantine``."""


def validate_sightings(sightings: DataFrame, tables: Tables) -> DataFrame:
    """Add ``reasons`` to staged sightings, including foreign key checks against the store."""
    flagged = flag_dangling_references(
        sightings, tables.stored_surveys, tables.stored_occurrences
    )
    foreign_key_rules = {
        "foreign_key:id_releve": "survey_is_gone",
        "foreign_key:id_occurrence": "occurrence_is_gone",
    }
    return _apply_sighting_rules(flagged, tables, foreign_key_rules).drop(
        "survey_is_gone", "occurrence_is_gone"
    )


def validate_new_sightings(sightings: DataFrame, tables: Tables) -> DataFrame:
    """Validate like ``validate_sightings`` without reading the store, for rows that do not reference it."""
    return _apply_sighting_rules(sightings, tables, {})


def _apply_sighting_rules(
    sightings: DataFrame, tables: Tables, extra_rules: Rules
) -> DataFrame:
    lookup = ReferenceLookup(tables, REFERENCE_COLUMNS)
    rules = {
        f"required:{name}": f"{name} IS NULL" for name in REQUIRED_COLUMNS
    } | RANGE_RULES
    # Without CASE, Spark evaluates subexpressions shared by two rules on every row, causing a vocabulary lookup per term.
    for name in REFERENCE_COLUMNS:
        needs_check = f"{name} IS NOT NULL"
        if name in TERM_COLUMNS:
            needs_check += f" AND NOT {lookup.has_type(name, TERM_COLUMNS[name])}"
            rules[f"term_type:{name}"] = (
                f"CASE WHEN {needs_check} THEN {lookup.is_listed(name)} END"
            )
        rules[f"foreign_key:{name}"] = (
            f"CASE WHEN {needs_check} THEN NOT {lookup.is_listed(name)} END"
        )
    has_invalid_coordinates = F.expr(
        f"NOT geom_local.srid <=> {LOCAL_SRID}"
    ) | ~is_finite("geom_local")
    rules["domain:meta_device_entry"] = (
        f"length(meta_device_entry) > {MAX_LABEL_LENGTH}"
    )
    rules["domain:geom_local"] = F.isnotnull("geom_local") & has_invalid_coordinates
    validated = lookup.joined(sightings).withColumn(
        "reasons", all_matching_cases(rules | extra_rules)
    )
    return validated.selectExpr(*sightings.columns, "reasons")


def flag_dangling_references(
    sightings: DataFrame, surveys: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Add ``survey_is_gone`` and ``occurrence_is_gone``, true when the referenced id is missing from the store.

    Only the ids are shuffled for the anti-join with the store. The few dangling rows are then joined back.
    """

    def find_dangling(column: str, stored: DataFrame, flag: str) -> DataFrame:
        references = sightings.select("fid", column).where(F.isnotnull(column))
        stored_ids = prevent_large_broadcast(stored.select(column))
        return attach(references, stored_ids, column, "left_anti").selectExpr(
            "fid", f"true AS {flag}"
        )

    flags = ["survey_is_gone", "occurrence_is_gone"]
    dangling = append_rows(
        find_dangling("id_releve", surveys, flags[0]),
        find_dangling("id_occurrence", occurrences, flags[1]),
    )
    flags_by_fid = materialize(
        dangling.groupBy("fid").agg(*(F.max(flag).alias(flag) for flag in flags))
    )
    has_reference = F.expr("id_releve IS NOT NULL OR id_occurrence IS NOT NULL")
    return update_from(sightings, flags_by_fid, ["fid"], only=has_reference).fillna(
        False, flags
    )


def validate_transects(transects: DataFrame) -> DataFrame:
    """Add ``reasons`` to staged transect rows."""
    is_line = F.expr("geom_local.type <=> 'LineString'") & is_usable("geom_local")
    rules = {
        "required:transect": "transect IS NULL OR transect = ''",
        "required:visit_date_min": "visit_date_min IS NULL",
        **{
            f"too_long:{name}": f"length({name}) > {MAX_LABEL_LENGTH}"
            for name in ("tp", "cn", "vt")
        },
        "shape:geom_local": F.isnotnull("geom_local") & ~is_line,
    }
    return transects.withColumn("reasons", all_matching_cases(rules))


def get_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where("size(reasons) = 0").drop("reasons")


def get_quarantined_rows(validated: DataFrame) -> DataFrame:
    return validated.where("size(reasons) > 0")


def explode_violations(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one ``(fid, rule, column_name)`` row per rule violation."""
    reasons = validated.selectExpr("fid", *extra_columns, "explode(reasons) AS reason")
    return reasons.selectExpr(
        "fid",
        *extra_columns,
        "substring_index(reason, ':', 1) AS rule",
        "substring_index(reason, ':', -1) AS column_name",
    )


def enforce_error_mode(invalid_rows: DataFrame, on_error: str) -> None:
    """Raise ``BadRowsError`` if there are invalid rows in ``fail`` mode. Do nothing in ``quarantine`` mode."""
    if on_error not in ERROR_MODES:
        raise ValueError(
            f"Choose an error mode from {', '.join(ERROR_MODES)}, not {on_error!r}"
        )
    if on_error == "fail" and (example := invalid_rows.first()):
        raise BadRowsError(f"The input has bad rows, such as {example.asDict()}")


def find_draft_blockers(drafts: DataFrame, tables: Tables) -> DataFrame:
    """Return ``(fid, import_valid, blocker)`` per draft, setting ``import_valid`` to true if there is no blocker."""
    blocker = first_matching_case(
        {
            "constraint": "size(reasons) > 0",
            "no_geometry": ~has_vertices("geom_local"),
            "no_observer": "array_size(array_compact(observers)) = 0 AND coalesce(observers_txt, '') = ''",
        }
    )
    validated = validate_sightings(drafts, tables).withColumn("blocker", blocker)
    return validated.selectExpr(
        "fid", "IF(blocker IS NULL, true, import_valid) AS import_valid", "blocker"
    )


def find_invalid_source_keys(sightings: DataFrame) -> DataFrame:
    """Return the source records whose ``(source_import, id_import)`` key is incomplete or duplicated."""
    records = sightings.groupBy("source_import", "id_import").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_imported()).alias("n_imported"),
        F.count_if(is_pending()).alias("n_pending"),
        F.min("fid").alias("first_fid"),
        F.max("fid").alias("last_fid"),
    )
    problem = first_matching_case(
        {
            "null_key": "source_import IS NULL OR id_import IS NULL",
            "repeated": "n_rows > 1",
        }
    )
    invalid_records = records.withColumn("problem", problem).where(
        "problem IS NOT NULL"
    )
    return invalid_records.select(
        "first_fid",
        "source_import",
        "id_import",
        "problem",
        "n_rows",
        "n_imported",
        "n_pending",
        "last_fid",
    )
