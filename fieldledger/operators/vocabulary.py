"""Controlled vocabulary operations: default terms, lookup by code and taxonomic scope checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.text import first_matching_case, join_sorted_labels
from fieldledger.operators.joins import look_up
from fieldledger.schemas import TAXON_RANKS, TERM_COLUMNS

# Maps each term column to its default term id, or None if its term type has no default.
TermDefaults = Mapping[str, int | None]


def get_term_defaults(terms: DataFrame) -> TermDefaults:
    """Return the lowest default term id of the expected type for each term column."""
    min_id_exprs = (
        f"min(IF(mnemo_type = '{term_type}', id_nomenclature, NULL)) AS {name}"
        for name, term_type in TERM_COLUMNS.items()
    )
    return terms.where("is_default").selectExpr(*min_id_exprs).first().asDict()


def min_term_id(term_type: str, code: str) -> Column:
    """Return an aggregate expression for the lowest term id with the given type and code."""
    return F.min(
        F.when(
            (F.col("mnemo_type") == term_type) & (F.col("cd_nomenclature") == code),
            F.col("id_nomenclature"),
        )
    )


def id_literal(value: int | None) -> Column:
    return F.expr(f"bigint({'NULL' if value is None else int(value)})")


def apply_term_defaults(sightings: DataFrame, defaults: TermDefaults) -> DataFrame:
    """Fill nulls in the term columns with their defaults. Existing ids are preserved, even if unknown."""
    return sightings.withColumns(
        {
            name: F.coalesce(name, id_literal(term_id))
            for name, term_id in defaults.items()
        }
    )


def find_defaulted_terms(sightings: DataFrame, defaults: TermDefaults) -> DataFrame:
    """Return ``(fid, column_name, id_nomenclature)`` for each null that ``apply_term_defaults`` fills."""
    incomplete = sightings.where(
        " OR ".join(f"{name} IS NULL" for name in TERM_COLUMNS)
    )
    null_terms = unpivot_term_columns(incomplete, ["fid"]).where(
        "id_nomenclature IS NULL"
    )
    return null_terms.withColumn("id_nomenclature", default_term_id(defaults))


def default_term_id(defaults: TermDefaults) -> Column:
    """Return the default term id for a row produced by ``unpivot_term_columns``."""
    return F.map_from_arrays(
        F.lit(list(defaults)), F.array(*map(id_literal, defaults.values()))
    )[F.col("column_name")]


def unpivot_term_columns(sightings: DataFrame, id_columns: list[str]) -> DataFrame:
    """Unpivot the term columns into ``(column_name, id_nomenclature)`` rows, keeping ``id_columns``."""
    return sightings.unpivot(
        id_columns, list(TERM_COLUMNS), "column_name", "id_nomenclature"
    )


def active_terms(terms: DataFrame) -> DataFrame:
    """Return the active terms in entry form order, with their type and readable lists of their taxonomic scopes."""
    return (
        terms.where("active")
        .select(
            "id_nomenclature",
            "cd_nomenclature",
            "mnemonique",
            "label_default",
            "definition_default",
            "id_type",
            "mnemo_type",
            "source_type",
            *(
                join_sorted_labels(F.array_distinct(F.col("scopes")[rank])).alias(rank)
                for rank in TAXON_RANKS
            ),
        )
        .orderBy(
            F.asc_nulls_last("mnemo_type"),
            F.asc_nulls_last("mnemonique"),
            "id_nomenclature",
        )
    )


def find_invalid_terms(
    sightings: DataFrame, terms: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Return the term values an entry form would not offer, with ``problem`` set to inactive or out_of_scope."""
    taxon_ranks = taxa.select("cd_nom", F.struct(*TAXON_RANKS).alias("taxon"))
    restricted = terms.where("active IS NOT TRUE OR size(scopes) > 0").select(
        "id_nomenclature", "active", "scopes"
    )
    term_values = look_up(
        unpivot_term_columns(sightings, ["fid", "cd_nom"]),
        restricted,
        "id_nomenclature",
        "inner",
    )
    in_scope = " AND ".join(
        f"(scope.{rank} IS NULL OR scope.{rank} IN ('all', taxon.{rank}))"
        for rank in TAXON_RANKS
    )
    problem = first_matching_case(
        {
            "inactive": "active IS NOT TRUE",
            "out_of_scope": f"taxon IS NOT NULL AND exists(scopes, scope -> {in_scope}) IS NOT TRUE",
        }
    )
    validated = look_up(term_values, taxon_ranks, "cd_nom").select(
        "fid", "column_name", "id_nomenclature", problem.alias("problem")
    )
    return validated.where("problem IS NOT NULL")
