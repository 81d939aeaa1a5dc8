"""Normalize flat sightings into surveys, survey observers, occurrences and countings."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.clock import time_of_day_or_null
from fieldledger.functions.json_fields import to_json_object
from fieldledger.functions.keys import hash_key, geometry_hash_key
from fieldledger.functions.text import join_sorted_labels
from fieldledger.functions.workflow import observers_or_digitiser
from fieldledger.operators.joins import attach, look_up, size_aware_join
from fieldledger.operators.lineage import collect_sorted_fids
from fieldledger.operators.numbering import assign_ids
from fieldledger.operators.people import resolve_team_names, with_team
from fieldledger.operators.updates import update_where
from fieldledger.schemas import (
    OCCURRENCE_FIELDS,
    OCCURRENCE_LINEAGE_KEY,
    STORED_COUNTING,
    STORED_OCCURRENCES,
    STORED_SURVEYS,
    SURVEY_FIELDS,
    SURVEY_LINEAGE_KEY,
)
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize

# Default taxonomy version for sightings that don't specify one.
TAXONOMY_VERSION = 17

# Values of "presence" in a counting's JSON, for presence-only and counted records respectively.
SEEN, COUNTED = "présence", "dénombrement"

SURVEY_COLUMNS = [name for name in STORED_SURVEYS if name != "observers"]
OCCURRENCE_COLUMNS = [name for name in STORED_OCCURRENCES if name != "countings"]


def survey_key(team_sql: str) -> Column:
    """Build the survey grouping key by hashing location, time span, method and the ``team_sql`` expression."""
    return geometry_hash_key(
        "geom_local",
        *(name for name in SURVEY_FIELDS if name != "geom_local"),
        team_sql,
    )


def group_into_surveys(sightings: DataFrame) -> DataFrame:
    """Aggregate to one survey per ``survey_key``, with ``survey_fid`` (minimum fid) and ``survey_rows`` (row count).

    Timestamps are split into dates and times, and a null ``observers_txt`` falls back to the team's ``names``.
    """
    available_columns = [
        name for name in (*SURVEY_FIELDS, "names") if name in sightings.columns
    ]
    grouped = sightings.groupBy("survey_key").agg(
        F.expr("min(fid) AS survey_fid"),
        F.expr("count(*) AS survey_rows"),
        # One aggregate per field lets Spark prune unused columns before the shuffle.
        *(F.any_value(name).alias(name) for name in available_columns),
    )
    return with_survey_fields(grouped)


def with_survey_fields(df: DataFrame) -> DataFrame:
    """Convert each row's timestamps and observer text to the survey format."""
    return split_date_hours(df).withColumn("observers_txt", observers_text())


def observers_text() -> Column:
    """Return ``observers_txt``, falling back to the team's sorted and concatenated ``names``."""
    return F.coalesce("observers_txt", join_sorted_labels("names")).alias(
        "observers_txt"
    )


def split_date_hours(df: DataFrame) -> DataFrame:
    """Split the start and end timestamps into date and time of day. A null end defaults to the start."""
    start = F.col("date_min")
    end = F.coalesce("date_max", "date_min")
    return df.withColumns(
        {
            "date_min": start.cast("date"),
            "date_max": end.cast("date"),
            "hour_min": time_of_day_or_null(start),
            "hour_max": time_of_day_or_null(end),
        }
    )


def number_surveys(surveys: DataFrame, after: int) -> DataFrame:
    return assign_ids(surveys, "id_releve", ["date_min", "survey_fid"], after)


def build_surveys(
    sightings: DataFrame, persons: DataFrame, after: int = 0
) -> DataFrame:
    """Build surveys with assigned ids and the sorted ``fids`` of their sightings.

    The fid arrays are joined after id assignment to keep them out of the sort.
    """
    keyed = _with_survey_key(sightings, persons)
    surveys, fid_lists = run_concurrently(
        sightings.sparkSession,
        lambda: number_surveys(group_into_surveys(keyed), after),
        lambda: materialize(collect_sorted_fids(keyed, "survey_key")),
    )
    return surveys.join(fid_lists, "survey_key", "left")


def _with_survey_key(sightings: DataFrame, persons: DataFrame) -> DataFrame:
    with_names = with_team(sightings, resolve_team_names(sightings, persons))
    return with_names.withColumn("survey_key", survey_key("array_join(names, ', ')"))


def to_survey_records(surveys: DataFrame, *further: Column | str) -> DataFrame:
    """Project surveys with assigned ids to the store schema, recording ``fids`` as JSON lineage."""
    lineage = to_json_object(F.col("fids").alias(SURVEY_LINEAGE_KEY))
    return surveys.withColumn("additional_fields", lineage).select(
        *SURVEY_COLUMNS, *further
    )


def survey_observers(sightings: DataFrame) -> DataFrame:
    """Return the distinct ``(id_releve, id_role)`` pairs from sightings linked to a survey."""
    return explode_observers(
        sightings.select("id_releve", observers_or_digitiser().alias("observers"))
    ).distinct()


def explode_observers(surveys: DataFrame) -> DataFrame:
    """Explode each row's ``observers`` array into non-null ``(id_releve, id_role)`` pairs."""
    pairs = surveys.selectExpr(
        "id_releve", "explode(array_distinct(observers)) AS id_role"
    )
    return pairs.where("id_releve IS NOT NULL AND id_role IS NOT NULL")


def fill_occurrence_defaults(
    sightings: DataFrame, taxa: DataFrame, taxonomy_version: int = TAXONOMY_VERSION
) -> DataFrame:
    """Fill a null cited name with the taxon's valid name, and a null taxonomy version with ``taxonomy_version``."""
    with_names = look_up(sightings, taxa.select("cd_nom", "nom_valide"), "cd_nom")
    updates = {
        "nom_cite": F.coalesce("nom_cite", "nom_valide"),
        "meta_v_taxref": F.coalesce("meta_v_taxref", F.lit(taxonomy_version)),
    }
    return with_names.withColumns(updates).selectExpr(*sightings.columns)


def number_occurrences(sightings: DataFrame, after: int) -> DataFrame:
    return assign_ids(sightings, "id_occurrence", ["id_releve", "fid"], after)


def build_occurrences(
    sightings: DataFrame,
    taxa: DataFrame,
    after: int = 0,
    taxonomy_version: int = TAXONOMY_VERSION,
) -> DataFrame:
    """Build one occurrence per sighting, assigning ids and filling defaults."""
    projected = sightings.selectExpr(
        "fid", "id_occurrence", "id_releve", *OCCURRENCE_FIELDS
    )
    return fill_occurrence_defaults(
        number_occurrences(projected, after), taxa, taxonomy_version
    )


def occurrence_records(sightings: DataFrame, *further: Column | str) -> DataFrame:
    """Project sightings with assigned ids to the store's occurrence schema, recording ``fid`` as JSON lineage."""
    lineage = to_json_object(F.col("fid").alias(OCCURRENCE_LINEAGE_KEY))
    return sightings.withColumn("additional_fields", lineage).select(
        *OCCURRENCE_COLUMNS, *further
    )


def presence_label() -> Column:
    return F.when(F.col("presence"), SEEN).otherwise(COUNTED)


def counting() -> Column:
    """Build a struct in the store's counting schema from a sighting with assigned ids."""
    additional_fields = to_json_object(presence_label().alias("presence")).alias(
        "additional_fields"
    )
    return F.struct(
        *(
            additional_fields if name == "additional_fields" else name
            for name in STORED_COUNTING
        )
    )


def to_counting_records(sightings: DataFrame) -> DataFrame:
    return sightings.select("id_occurrence", counting().alias("counting")).select(
        "id_occurrence", "counting.*"
    )


def explode_countings(occurrences: DataFrame, *keep: str) -> DataFrame:
    """Explode the ``countings`` arrays into one row per counting, with a 1-based ``counting_no``."""
    exploded = occurrences.selectExpr(
        "id_occurrence", *keep, "posexplode(countings) AS (position, counting)"
    )
    return exploded.where("counting IS NOT NULL").selectExpr(
        "id_occurrence", *keep, "position + 1 AS counting_no", "counting.*"
    )


def number_countings(sightings: DataFrame, after: int) -> DataFrame:
    return assign_ids(sightings, "id_counting", ["id_occurrence", "fid"], after)


def fill_import_date(staging: DataFrame, run_date: datetime.date) -> DataFrame:
    """Fill a null import date with ``run_date`` on rows with an occurrence, whether or not flagged for import."""
    needs_import_date = F.expr("date_import IS NULL AND id_occurrence IS NOT NULL")
    return update_where(staging, needs_import_date, {"date_import": F.lit(run_date)})


def with_occurrence_key(
    sightings: DataFrame, persons: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Add ``survey_key`` and ``occurrence_key``. A survey's sightings share the latter if only their counts differ."""
    with_defaults = fill_occurrence_defaults(_with_survey_key(sightings, persons), taxa)
    return with_defaults.withColumn(
        "occurrence_key", hash_key("survey_key", *OCCURRENCE_FIELDS)
    )


def build_grouped_occurrences(keyed: DataFrame, after: int = 0) -> DataFrame:
    """Aggregate to one occurrence per ``occurrence_key``, with an assigned id, source ``fids`` and count totals."""
    occurrences = keyed.groupBy("survey_key", "occurrence_key").agg(
        F.expr("min(fid) AS occurrence_fid"),
        F.expr(f"any_value(struct({', '.join(OCCURRENCE_FIELDS)})) AS fields"),
        F.expr("count(*) AS n_countings"),
        F.expr("sum(count_min) AS total_min"),
        F.expr("sum(count_max) AS total_max"),
    )
    surveys = keyed.groupBy("survey_key").agg(F.expr("min(fid) AS survey_fid"))
    joined = attach(
        materialize(occurrences), surveys, "survey_key", spread_by="occurrence_fid"
    )
    flattened = joined.selectExpr("* EXCEPT (survey_key, fields)", "fields.*")
    with_ids = assign_ids(
        flattened, "id_occurrence", ["survey_fid", "occurrence_fid"], after
    )
    return with_ids.join(
        materialize(collect_sorted_fids(keyed, "occurrence_key")),
        "occurrence_key",
        "left",
    )


def assign_shared_occurrence_ids(
    sightings: DataFrame,
    after: Mapping[str, int],
    key_columns: Sequence[str] = OCCURRENCE_FIELDS,
) -> DataFrame:
    """Assign a counting id per sighting, and a shared occurrence id to those in a survey that differ only in counts.

    Expects sightings with defaults already filled. Adds both ids, the occurrence's ``occurrence_fid`` (minimum fid)
    and ``n_countings``, and the row's ``counting_no``. ``key_columns`` identify an occurrence within a survey.
    """
    keyed = materialize(
        sightings.withColumn("occurrence_key", hash_key("id_releve", *key_columns))
    )
    aggregates = F.expr("min(fid) AS occurrence_fid"), F.expr("count(*) AS n_countings")
    group_stats = keyed.groupBy("occurrence_key").agg(*aggregates)
    with_stats = attach(keyed, materialize(group_stats), "occurrence_key").drop(
        "occurrence_key"
    )
    countings = assign_ids(
        with_stats,
        "id_counting",
        ["id_releve", "occurrence_fid", "fid"],
        after["id_counting"],
    )
    first_rows = countings.where("fid = occurrence_fid").selectExpr(
        "occurrence_fid", "id_counting AS first_counting"
    )
    occurrences = assign_ids(
        first_rows, "id_occurrence", ["first_counting"], after["id_occurrence"]
    )
    countings = attach(countings, occurrences, "occurrence_fid")
    return countings.withColumn(
        "counting_no", F.expr("int(id_counting - first_counting + 1)")
    ).drop("first_counting")


def shared_occurrence_records(sightings: DataFrame) -> DataFrame:
    """Build shared occurrences in the store schema, recording the first fid and the full fid list as JSON lineage."""
    singletons = sightings.where("n_countings = 1")
    shared = sightings.where("n_countings > 1")
    fid_lists = collect_sorted_fids(shared, "id_occurrence")
    first_rows = size_aware_join(
        shared.where("fid = occurrence_fid"), fid_lists, "id_occurrence", "inner"
    )
    first_rows = first_rows.unionByName(singletons.withColumn("fids", F.array("fid")))
    lineage = to_json_object(
        F.col("fid").alias(OCCURRENCE_LINEAGE_KEY),
        F.col("fids").alias(SURVEY_LINEAGE_KEY),
    )
    return first_rows.withColumn("additional_fields", lineage).select(
        *OCCURRENCE_COLUMNS
    )
