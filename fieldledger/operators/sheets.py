"""Parse the text cells of species list workbooks into dates, counts and ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.text import (
    trim_to_null,
    first_matching_case,
    normalize_label,
    person_name,
)
from fieldledger.operators.joins import attach, look_up
from fieldledger.operators.lists import get_register_entries
from fieldledger.operators.vocabulary import TermDefaults, id_literal
from fieldledger.schemas import TERM_COLUMNS
from fieldledger.sources.scratch import materialize
from fieldledger.sources.tables import Tables

LINE_KEY = ["workbook", "line_no"]

# Maps each term column populated from a sheet to its source label column.
TERM_LABEL_COLUMNS = {
    "id_nomenclature_grp_typ": "grp_typ_label",
    "id_nomenclature_life_stage": "life_stage_label",
}


def deduplicate_lines(sheets: DataFrame) -> DataFrame:
    """Deduplicate by workbook and line number, since a workbook may be submitted more than once."""
    return sheets.dropDuplicates(LINE_KEY)


def parse_cells(lines: DataFrame) -> DataFrame:
    """Parse the date and count cells, trim ``place_name``, and add ``presence`` and ``bad_columns``.

    A line without counts is a presence record with a count of 1. A single count is used as both min and max.
    """
    is_empty = {
        name: trim_to_null(name).isNull()
        for name in ("count_max", "count_min", "date_max")
    }
    parsed = {
        "count_max": _parse_count,
        "count_min": _parse_count,
        "date_max": _day,
        "date_min": _day,
    }
    parsed = {name: parser(name) for name, parser in parsed.items()}
    is_invalid = {
        name: value.isNull() & ~is_empty.get(name, F.lit(False))
        for name, value in parsed.items()
    }
    is_presence_only = is_empty["count_min"] & is_empty["count_max"]

    def resolve_count(name: str, fallback: str) -> Column:
        return (
            F.when(is_presence_only, 1)
            .when(is_empty[name], parsed[fallback])
            .otherwise(parsed[name])
        )

    return lines.withColumns(
        {
            "date_min": parsed["date_min"],
            "date_max": parsed["date_max"],
            "presence": is_presence_only,
            "count_min": resolve_count("count_min", "count_max"),
            "count_max": resolve_count("count_max", "count_min"),
            "place_name": trim_to_null("place_name"),
            "bad_columns": F.concat_ws(
                ",",
                *(F.when(condition, name) for name, condition in is_invalid.items()),
            ),
        }
    )


def _parse_count(cell: str) -> Column:
    return F.expr(
        rf"IF(trim({cell}) RLIKE r'^-?[0-9]+\z', try_cast({cell} AS int), NULL)"
    )


def _day(cell: str) -> Column:
    iso_date = (
        rf"regexp_replace(trim({cell}), r'^(\d\d)/(\d\d)/(\d{{4}})\z', '$3-$2-$1')"
    )
    return F.expr(
        rf"IF({iso_date} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({iso_date} AS date), NULL)"
    )


def resolve_labels(
    lines: DataFrame, tables: Tables, defaults: TermDefaults
) -> DataFrame:
    """Resolve dataset, digitiser, observer and term labels to ids.

    Ambiguous labels resolve to the smallest id, blank terms to their default, and unknown labels to null.
    """
    person_lookup = _build_label_lookup(tables.persons, "id_role", person_name())
    dataset_lookup = _build_label_lookup(
        get_register_entries(tables.registers, "dataset"), "entry_id", "label"
    )
    resolved = attach(
        lines,
        _resolve_teams(lines, person_lookup),
        "observer_labels",
        spread_by="line_no",
    )
    resolved = _look_up_id(resolved, "id_dataset", "dataset_label", dataset_lookup)
    resolved = _look_up_id(resolved, "id_digitiser", "digitiser_label", person_lookup)
    updates = {
        "observers": F.expr("coalesce(observers, array())"),
        "n_unknown_observers": F.expr("coalesce(n_unknown_observers, 0)"),
    }
    for name, cell in TERM_LABEL_COLUMNS.items():
        terms = tables.terms.where(F.col("mnemo_type") == TERM_COLUMNS[name])
        resolved = _look_up_id(
            resolved,
            name,
            cell,
            _build_label_lookup(terms, "id_nomenclature", "label_default"),
        )
        updates[name] = F.when(
            trim_to_null(cell).isNull(), id_literal(defaults[name])
        ).otherwise(F.col(name))
    return resolved.withColumns(updates)


def _build_label_lookup(entries: DataFrame, key: str, label: Column | str) -> DataFrame:
    return entries.groupBy(normalize_label(label).alias("_label")).agg(F.min(key))


def _look_up_id(
    df: DataFrame,
    id_column: str,
    cell: str,
    lookup: DataFrame,
    spread_by: str = "line_no",
) -> DataFrame:
    normalized = df.withColumn("_label", normalize_label(cell))
    return look_up(
        normalized, lookup.toDF("_label", id_column), "_label", spread_by=spread_by
    ).drop("_label")


def _resolve_teams(lines: DataFrame, person_lookup: DataFrame) -> DataFrame:
    teams = lines.select("observer_labels").distinct()
    labels = teams.selectExpr(
        "*", "explode(split(observer_labels, ';')) AS entry"
    ).where("trim(entry) != ''")
    members = _look_up_id(
        labels, "id_role", "entry", person_lookup, spread_by="observer_labels"
    )
    return materialize(
        members.groupBy("observer_labels").agg(
            F.expr("sort_array(collect_set(id_role)) AS observers"),
            F.expr("count_if(id_role IS NULL) AS n_unknown_observers"),
        )
    )


def line_status() -> Column:
    """Return a line's first validation failure, or ``imported`` if there is none.

    The line's cells, labels, taxon and site must already be resolved.
    """
    required_ids = ("id_dataset", "id_digitiser", *TERM_LABEL_COLUMNS)
    return first_matching_case(
        {
            "bad_cell": "bad_columns != ''",
            "bad_label": " OR ".join(f"{name} IS NULL" for name in required_ids),
            "no_taxon": "cd_nom IS NULL",
            "bad_range": "date_max < date_min OR count_max < count_min OR count_min < 0",
            "no_site": "id_area IS NULL",
        },
        otherwise="imported",
    )


def workbook_summaries(lines: DataFrame) -> DataFrame:
    """Return the line count, line number range and distinct taxon name count for each workbook."""
    return lines.groupBy("workbook").agg(
        F.count("*").alias("n_lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count_distinct(normalize_label("taxon_name")).alias("n_taxon_names"),
    )
