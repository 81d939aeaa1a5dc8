"""Build the synthesis: a denormalised table of the store with one row per counting and no import ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.json_fields import extract_string
from fieldledger.functions.keys import hash_key, geometry_hash_key
from fieldledger.operators.joins import attach, look_up, salted_join
from fieldledger.operators.lineage import format_key_list, strip_lineage
from fieldledger.operators.sightings import presence_label, explode_countings
from fieldledger.sources.scratch import materialize

RECORD_KEY = ["id_occurrence", "counting_no"]
INHERITED_SURVEY_COLUMNS = [
    "id_releve",
    "id_dataset",
    "date_min",
    "date_max",
    "observers_txt",
    "altitude_min",
    "altitude_max",
]


def build_stored_records(
    surveys: DataFrame,
    occurrences: DataFrame,
    shape_columns: Sequence[str] = ("geom_local",),
) -> DataFrame:
    """Build one record per counting with a stored survey, including its ``shape_columns`` and the user JSON fields."""
    stripped_occurrences = strip_lineage(occurrences).withColumnRenamed(
        "additional_fields", "occurrence_fields"
    )
    countings = explode_countings(
        stripped_occurrences,
        "id_releve",
        "cd_nom",
        "nom_cite",
        "occurrence_fields",
        "kept_keys",
    )
    return _build_records(
        strip_lineage(surveys).withColumnsRenamed(
            {"additional_fields": "survey_fields", "kept_keys": "survey_keys"}
        ),
        countings.withColumn(
            "presence", extract_string("additional_fields", "presence")
        ),
        shape_columns,
    )


def filter_referenced_surveys(occurrences: DataFrame, surveys: DataFrame) -> DataFrame:
    """Keep only the surveys referenced by ``occurrences``, to avoid shuffling every stored shape for a few records."""
    survey_ids = materialize(occurrences.select("id_releve").distinct())
    return attach(surveys, survey_ids, "id_releve", "left_semi", spread_by="id_releve")


def build_new_records(surveys: DataFrame | None, sightings: DataFrame) -> DataFrame:
    """Build records from an import's surveys and sightings, which have ids assigned but no user fields yet.

    If the sightings already include their survey's columns, pass None for ``surveys`` to avoid a shuffle.
    """
    empty_keys = F.expr("CAST(array() AS array<string>)")
    survey_defaults = {"survey_fields": F.lit("{}"), "survey_keys": empty_keys}
    sighting_columns = {
        "presence": presence_label(),
        "occurrence_fields": F.lit("{}"),
        "kept_keys": empty_keys,
    }
    if surveys is None:
        return _build_records(
            None, sightings.withColumns(sighting_columns | survey_defaults)
        )
    return _build_records(
        surveys.withColumns(survey_defaults), sightings.withColumns(sighting_columns)
    )


def _build_records(
    surveys: DataFrame | None,
    countings: DataFrame,
    shape_columns: Sequence[str] = ("geom_local",),
) -> DataFrame:
    counting_columns = [
        *RECORD_KEY,
        "id_counting",
        "cd_nom",
        "nom_cite",
        "count_min",
        "count_max",
        "presence",
        "occurrence_fields",
    ]
    survey_columns = [*INHERITED_SURVEY_COLUMNS, "survey_fields", *shape_columns]
    if surveys is not None:
        # Never broadcast surveys: those that share a large shape are small on disk but large in memory.
        projected_surveys = surveys.select(*survey_columns, "survey_keys").hint("merge")
        countings = salted_join(
            countings.select(*counting_columns, "id_releve", "kept_keys"),
            projected_surveys,
            "id_releve",
            "inner",
            "id_occurrence",
        )
    return countings.select(
        *counting_columns,
        *survey_columns,
        format_key_list(F.array_union("survey_keys", "kept_keys")).alias("extra_keys"),
    )


def with_valid_name(records: DataFrame, taxa: DataFrame) -> DataFrame:
    joined = look_up(
        records,
        taxa.select("cd_nom", "nom_valide"),
        "cd_nom",
        spread_by="id_occurrence",
    )
    return joined.selectExpr(*records.columns, "nom_valide")


def build_synthesis(
    surveys: DataFrame, occurrences: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Build the full synthesis table for a store."""
    return with_valid_name(build_stored_records(surveys, occurrences), taxa)


def compute_synthesis_changes(
    surveys: DataFrame,
    occurrences: DataFrame,
    taxa: DataFrame,
    previous_hashes: DataFrame | None,
) -> DataFrame:
    """Return inserted and updated records, plus a tombstone flagged ``removed`` for each deleted record.

    ``previous_hashes`` holds the key and latest ``content`` hash of each record written so far. Each stored table is
    scanned once to compare hashes, with survey shapes replaced by keys. Shapes are fetched only for changed records.
    """
    shape_columns = (
        ["shape_key", "geom_local"] if previous_hashes is None else ["shape_key"]
    )
    keyed_surveys = surveys.withColumn("shape_key", geometry_hash_key("geom_local"))
    records = with_valid_name(
        build_stored_records(keyed_surveys, occurrences, shape_columns), taxa
    )
    records = records.withColumn(
        "content", hash_key(*records.drop("geom_local").columns)
    ).drop("shape_key")
    if previous_hashes is not None:
        joined = records.join(
            previous_hashes.selectExpr(*RECORD_KEY, "content AS before"),
            RECORD_KEY,
            "full",
        )
        changed = materialize(joined.where("NOT content <=> before").drop("before"))
        shapes = filter_referenced_surveys(
            changed, surveys.select("id_releve", "geom_local")
        ).hint("merge")
        records = salted_join(changed, shapes, "id_releve", "left", "id_occurrence")
    return records.select(
        *sorted(records.columns), F.isnull("content").alias("removed")
    )
