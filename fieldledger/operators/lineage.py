"""Link staging rows to stored surveys and occurrences through the lineage references (claims) in their JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.json_fields import (
    SMALL_INTEGER_PATTERN,
    extract_integer,
    extract_integer_array,
    single_key_pattern,
    get_top_level_keys,
    drop_json_keys,
)
from fieldledger.operators.joins import prevent_large_broadcast
from fieldledger.operators.updates import update_from
from fieldledger.schemas import LINEAGE_KEYS, OCCURRENCE_LINEAGE_KEY, SURVEY_LINEAGE_KEY
from fieldledger.sources.scratch import materialize

# Each group's fids are sorted in ranges of 2**_RANGE_BITS to distribute the sort across tasks.
_RANGE_BITS = 16


def collect_sorted_fids(df: DataFrame, key: str = "id_releve") -> DataFrame:
    """Collect each key's ``fids`` in ascending order. The final task only orders and concatenates presorted ranges."""
    ranges_df = df.groupBy(key, F.shiftright("fid", _RANGE_BITS)).agg(
        F.expr("sort_array(collect_list(fid)) AS part")
    )
    return ranges_df.groupBy(key).agg(
        F.expr("flatten(sort_array(collect_list(part))) AS fids")
    )


def survey_claims(surveys: DataFrame, *keep: str) -> DataFrame:
    """Extract the distinct ``(id_releve, fid)`` pairs from the surveys' lineage JSON."""
    return surveys.select(
        "id_releve",
        *keep,
        F.explode(extract_integer_array("additional_fields", SURVEY_LINEAGE_KEY)).alias(
            "fid"
        ),
    )


def occurrence_claims(occurrences: DataFrame) -> DataFrame:
    """Extract the ``(id_occurrence, fid)`` pairs from the occurrences' lineage JSON."""
    parsed_df = occurrences.select(
        "id_occurrence",
        extract_integer("additional_fields", OCCURRENCE_LINEAGE_KEY).alias("fid"),
    )
    # Drop nulls with explode: Spark would push a plain filter below the projection and parse the JSON twice.
    return parsed_df.selectExpr(
        "id_occurrence", "explode(IF(fid IS NULL, NULL, array(fid))) AS fid"
    )


def resolve_fid_claims(claims_df: DataFrame, id_column: str) -> DataFrame:
    """Return the smallest referencing ID (``claimant``) and the reference count (``n_claims``) for each ``fid``."""
    return claims_df.groupBy("fid").agg(
        F.min(id_column).alias("claimant"), F.count("*").alias("n_claims")
    )


def link_survey_ids(
    staging: DataFrame, surveys: DataFrame, device: str | None = None
) -> DataFrame:
    """Backfill null survey IDs from survey lineage, optionally using only surveys from one entry device."""
    candidates_df = (
        surveys
        if device is None
        else surveys.where(F.col("meta_device_entry") == device)
    )
    return _fill_ids_from_claims(
        staging, survey_claims(candidates_df), "id_releve", F.lit(True)
    )


def link_occurrence_ids(staging: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Backfill null occurrence IDs from occurrence lineage, for rows that have a survey ID."""
    return _fill_ids_from_claims(
        staging,
        occurrence_claims(occurrences),
        "id_occurrence",
        F.isnotnull("id_releve"),
    )


def _fill_ids_from_claims(
    staging: DataFrame, claims_df: DataFrame, id_column: str, is_eligible: Column
) -> DataFrame:
    """Backfill null IDs on eligible staging rows, and add ``n_claims`` and ``newly_linked``.

    The update joins full rows only to the claims that fill a null ID. The join to all claims is needed only for
    ``n_claims``. Because the claims are grouped by fid, Spark eliminates that join when the column is unused.
    """
    resolved_df = resolve_fid_claims(materialize(claims_df), id_column)
    needs_id = F.isnull(id_column) & is_eligible
    updates_df = resolved_df.join(
        prevent_large_broadcast(staging.where(needs_id).select("fid")),
        "fid",
        "left_semi",
    )
    updates_df = materialize(
        updates_df.selectExpr("fid", f"claimant AS {id_column}", "true AS newly_linked")
    )
    linked_df = update_from(staging, updates_df, ["fid"], only=needs_id).join(
        resolved_df.drop("claimant"), "fid", "left"
    )
    status_exprs = (
        "coalesce(n_claims, 0) AS n_claims",
        "newly_linked IS TRUE AS newly_linked",
    )
    return linked_df.select(*staging.columns, *map(F.expr, status_exprs))


def format_key_list(keys: Column) -> Column:
    return F.array_join(F.sort_array(keys), ",")


def strip_lineage(df: DataFrame) -> DataFrame:
    """Remove the import's lineage keys from ``additional_fields``, and add ``stripped`` and ``kept_keys``."""
    is_lineage_only = F.col("additional_fields").rlike(
        single_key_pattern(OCCURRENCE_LINEAGE_KEY, SMALL_INTEGER_PATTERN)
    )
    keys = F.when(is_lineage_only, F.lit([OCCURRENCE_LINEAGE_KEY])).otherwise(
        get_top_level_keys("additional_fields")
    )
    output_columns = {
        "stripped": F.arrays_overlap("_keys", F.lit(list(LINEAGE_KEYS))),
        "kept_keys": F.array_except("_keys", F.lit(list(LINEAGE_KEYS))),
        "additional_fields": F.when(is_lineage_only, "{}").otherwise(
            drop_json_keys("additional_fields", LINEAGE_KEYS, "_keys")
        ),
    }
    return df.withColumn("_keys", keys).withColumns(output_columns).drop("_keys")
