"""Reference tables for staging data: people, taxa, terms, datasets, habitats, modules and mapped areas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.shapes import is_usable
from fieldledger.functions.text import all_matching_cases, normalize_label, person_name
from fieldledger.operators.joins import look_up
from fieldledger.operators.updates import append_rows
from fieldledger.schemas import TERM_COLUMNS
from fieldledger.sources.tables import Tables

# Staging columns that are foreign keys to a reference table.
REFERENCE_COLUMNS = ("id_dataset", "id_digitiser", "cd_nom", "cd_hab", *TERM_COLUMNS)

MAX_INLINE_TERMS = 5_000

REFERENCE_TABLE_KEYS = {
    "persons": ["id_role"],
    "taxa": ["cd_nom"],
    "terms": ["id_nomenclature"],
    "registers": ["kind", "entry_id"],
    "dataset_sites": ["id_cor_dataset_site"],
}

# Term types offered as picklists in the data entry workbook.
WORKBOOK_TERM_TYPES = ("TYP_GRP", "STADE_VIE")


class BrokenKeyError(ValueError):
    """Raised when a table has a null or duplicate key."""


def get_register_entries(registers: DataFrame, kind: str) -> DataFrame:
    """Return the register entries of one kind: dataset, habitat or module."""
    return registers.where(F.col("kind") == kind)


def get_reference_table(tables: Tables, column: str) -> DataFrame:
    """Return the reference table for one of the ``REFERENCE_COLUMNS``, with its key named ``entry_id``."""
    if column in TERM_COLUMNS:
        return tables.terms.withColumnRenamed("id_nomenclature", "entry_id")
    if column == "id_digitiser":
        return tables.persons.withColumnRenamed("id_role", "entry_id")
    if column == "cd_nom":
        return tables.taxa.withColumnRenamed("cd_nom", "entry_id")
    return get_register_entries(
        tables.registers, {"id_dataset": "dataset", "cd_hab": "habitat"}[column]
    )


class ReferenceLookup:
    """Builds SQL expressions that look up reference data for a subset of the ``REFERENCE_COLUMNS``.

    The expressions apply to the DataFrame returned by ``joined``, and each column requires one join.
    The vocabulary, which sixteen columns reference, is instead inlined as literals unless it has more
    than ``MAX_INLINE_TERMS`` terms.
    """

    def __init__(self, tables: Tables, columns: Iterable[str]):
        self._lists = tables
        self._columns = list(columns)
        self._terms = []
        if not set(self._columns).isdisjoint(TERM_COLUMNS):
            terms = tables.terms.selectExpr(
                "id_nomenclature AS id", "mnemo_type", "new_id", "withdrawn"
            )
            self._terms = terms.take(MAX_INLINE_TERMS + 1)
        if len(self._terms) <= MAX_INLINE_TERMS:
            self._columns = [
                column for column in self._columns if column not in TERM_COLUMNS
            ]

    def joined(self, df: DataFrame, spread_by: str = "fid") -> DataFrame:
        for column in self._columns:
            entries = get_reference_table(self._lists, column)
            attrs = (
                name
                for name in entries.columns
                if name in ("entry_id", "mnemo_type", "new_id", "withdrawn")
            )
            lookup = entries.selectExpr(
                f"entry_id AS {column}",
                *(f"{attr} AS _{attr}_{column}" for attr in attrs),
            )
            df = look_up(df, lookup, column, spread_by=spread_by)
        return df

    def is_listed(self, column: str) -> str:
        if column in self._columns:
            return f"_entry_id_{column} IS NOT NULL"
        # A single JSON string is much cheaper for the query planner than hundreds of numeric literals.
        return f"array_contains(from_json('{[term.id for term in self._terms]}', 'array<bigint>'), {column})"

    def has_type(self, column: str, term_type: str) -> str:
        if column in self._columns:
            return f"_mnemo_type_{column} <=> '{term_type}'"
        return _is_in_sql(
            column, [term.id for term in self._terms if term.mnemo_type == term_type]
        )

    def is_withdrawn(self, column: str) -> str:
        if column in self._columns:
            return f"_withdrawn_{column} IS TRUE"
        return _is_in_sql(column, [term.id for term in self._terms if term.withdrawn])

    def new_id(self, column: str) -> str:
        if column in self._columns:
            return f"_new_id_{column}"
        pairs = ", ".join(
            f"{term.id}L, {term.new_id}L"
            for term in self._terms
            if term.new_id is not None
        )
        return f"map({pairs})[{column}]" if pairs else "bigint(NULL)"


def _is_in_sql(column: str, ids: list[int]) -> str:
    return (
        f"({column} IN ({', '.join(f'{entry_id}L' for entry_id in ids)})) IS TRUE"
        if ids
        else "false"
    )


def find_invalid_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the null or duplicate key values, with their row counts in ``n_rows``."""
    is_null = " OR ".join(f"{name} IS NULL" for name in key)
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("n_rows"))
        .where(f"n_rows > 1 OR {is_null}")
    )


def validate_reference_keys(tables: Tables) -> None:
    """Raise if a reference table has a null or duplicate key, which would drop or duplicate rows in a join."""
    invalid_keys = (
        find_invalid_keys(getattr(tables, name), key).selectExpr(
            f"'{name}' AS name", f"string(struct({', '.join(key)})) AS key"
        )
        for name, key in REFERENCE_TABLE_KEYS.items()
    )
    examples = (
        append_rows(*invalid_keys)
        .groupBy("name")
        .agg(F.min("key"))
        .orderBy("name")
        .collect()
    )
    if examples:
        raise BrokenKeyError(
            "; ".join(
                f"{name} has a null or repeated key, such as {key}"
                for name, key in examples
            )
        )


def find_reference_problems(tables: Tables) -> DataFrame:
    """Return ``(list_name, entry_id, problem)`` for entries that would cause a failed or ambiguous lookup."""

    def normalize_entries(
        df: DataFrame, name, key: str, label, scope=F.lit(None)
    ) -> DataFrame:
        label_key = F.struct(
            scope.cast("string").alias("scope"), normalize_label(label).alias("text")
        )
        return df.select(
            name.alias("list_name"),
            F.col(key).alias("entry_id"),
            label_key.alias("label"),
            "new_id",
        )

    entries = append_rows(
        normalize_entries(tables.persons, F.lit("person"), "id_role", person_name()),
        normalize_entries(tables.taxa, F.lit("taxon"), "cd_nom", "nom_valide"),
        normalize_entries(
            tables.terms,
            F.lit("term"),
            "id_nomenclature",
            "label_default",
            F.col("mnemo_type"),
        ),
        normalize_entries(tables.registers, F.col("kind"), "entry_id", "label"),
    )
    label_counts = entries.groupBy("list_name", "label").agg(
        F.count("*").alias("n_uses")
    )
    known_ids = entries.selectExpr(
        "list_name", "entry_id AS new_id", "true AS is_listed"
    ).distinct()
    enriched = look_up(
        entries, label_counts, ["list_name", "label"], spread_by="entry_id"
    )
    enriched = look_up(
        enriched, known_ids, ["list_name", "new_id"], spread_by="entry_id"
    )
    checks = {
        "no_label": "label.text IS NULL",
        "shared_label": "label.text IS NOT NULL AND n_uses > 1",
        "unlisted_new_id": "new_id IS NOT NULL AND is_listed IS NULL",
    }
    problems = enriched.select(
        "list_name", "entry_id", F.explode(all_matching_cases(checks)).alias("problem")
    )
    return problems.union(_find_link_problems(tables))


def _find_link_problems(tables: Tables) -> DataFrame:
    link_key = "id_cor_dataset_site"
    first_links = tables.dataset_sites.groupBy("id_area", "id_dataset").agg(
        F.min(link_key).alias("first_link")
    )
    links = look_up(
        tables.dataset_sites, first_links, ["id_area", "id_dataset"], spread_by=link_key
    )
    lookup = ReferenceLookup(tables, ["id_dataset"])
    checks = {
        "unknown_dataset": f"NOT {lookup.is_listed('id_dataset')}",
        "no_shape": ~is_usable("geom"),
        "repeated_pair": f"first_link < {link_key}",
    }
    return lookup.joined(links, link_key).select(
        F.lit("dataset_site"), link_key, F.explode(all_matching_cases(checks))
    )


def build_entry_picklists(tables: Tables) -> dict[str, DataFrame]:
    """Return the ``(entry_id, label)`` picklists for the data entry workbook, keyed by list name."""
    linked_ids = tables.dataset_sites.selectExpr("id_dataset AS entry_id")
    mapped_datasets = get_register_entries(tables.registers, "dataset").join(
        linked_ids, "entry_id", "left_semi"
    )
    picklists = {
        "dataset": mapped_datasets.select("entry_id", "label"),
        "person": tables.persons.where("contributor AND active").select(
            "id_role", person_name()
        ),
        "checklist": tables.taxa.select(
            "cd_nom", F.explode(F.array_distinct("local_names"))
        ),
    }
    for term_type in WORKBOOK_TERM_TYPES:
        active_terms = tables.terms.where(
            F.col("active") & (F.col("mnemo_type") == term_type)
        )
        picklists[term_type] = active_terms.select("id_nomenclature", "label_default")
    return {
        name: df.toDF("entry_id", "label").where("label IS NOT NULL")
        for name, df in picklists.items()
    }
