"""Keep staging and the sighting store in sync: redeliveries, rollbacks, deduplication and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.json_fields import set_json_key
from fieldledger.functions.keys import geometry_hash_key
from fieldledger.functions.text import all_matching_cases
from fieldledger.operators.joins import attach, with_bloom_filter_flag
from fieldledger.operators.lineage import (
    resolve_fid_claims,
    collect_sorted_fids,
    occurrence_claims,
    survey_claims,
)
from fieldledger.operators.sightings import explode_observers, split_date_hours
from fieldledger.operators.updates import (
    find_new_rows,
    append_rows,
    update_from,
    transform_subset,
    update_where,
)
from fieldledger.schemas import OCCURRENCE_STAGING, SURVEY_FIELDS, SURVEY_LINEAGE_KEY
from fieldledger.sources.scratch import materialize

RECORD_KEY = "record_key"


def merge_delivery(delivery: DataFrame, current: DataFrame | None) -> DataFrame:
    """Return the latest version of each source record affected by a delivery of new rows.

    Versions are ordered by edit time, then arrival order. A row with an incomplete source key is its own record.
    Duplicates are detected from the keys alone, so most rows with a unique key are never shuffled.
    """
    key_expr = "coalesce(concat(id_import, ' in ', source_import), string(fid))"
    versions = delivery.selectExpr(
        f"{key_expr} AS {RECORD_KEY}",
        *OCCURRENCE_STAGING,
        "1L AS n_versions",
        "date_import IS NOT NULL AS already_imported",
    )
    versions = append_rows(versions.withColumn("is_new", F.lit(True)), current)
    versions = versions.withColumn("code", F.xxhash64(RECORD_KEY))
    versions = with_bloom_filter_flag(
        versions,
        versions.groupBy("code").count().where("count > 1"),
        "code",
        "may_repeat",
    )
    latest = _get_latest_versions(versions.where("may_repeat"))
    return latest.union(
        versions.where("is_new AND NOT may_repeat").select(*latest.columns)
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record that has at least one ``is_new`` version."""
    records = versions.groupBy(RECORD_KEY).agg(
        F.expr(
            f"max_by(struct({', '.join(OCCURRENCE_STAGING)}), struct(date_maj, fid)) AS latest"
        ),
        F.expr("sum(n_versions) AS n_versions"),
        F.expr("bool_or(already_imported) AS already_imported"),
        F.expr("bool_or(is_new) AS is_new"),
    )
    return records.where("is_new").select(
        RECORD_KEY, "latest.*", "n_versions", "already_imported"
    )


def plan_rollback(
    staging: DataFrame, surveys: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return ``(kind, entity_id, n_children)`` for the latest import's staging rows and their stored entities."""
    latest_import_date = staging.agg(F.max("date_import")).first()[0]
    rollback_rows = materialize(
        staging.where(F.col("date_import") == F.lit(latest_import_date)).select(
            "fid", "id_releve", "id_occurrence"
        )
    )

    lineage = occurrence_claims(occurrences).select("id_occurrence", "fid")
    lineage = attach(
        lineage,
        rollback_rows.select("fid"),
        "fid",
        "left_semi",
        spread_by="id_occurrence",
    )
    ids_to_delete = materialize(
        append_rows(rollback_rows, lineage).select("id_occurrence").distinct()
    )
    referenced_surveys = (
        occurrences.join(ids_to_delete, "id_occurrence", "left_anti")
        .select("id_releve")
        .distinct()
    )
    empty_surveys = (
        rollback_rows.select("id_releve")
        .distinct()
        .join(referenced_surveys, "id_releve", "left_anti")
    )

    def to_plan_rows(
        rows: DataFrame, kind: str, key: str, child_count: str
    ) -> DataFrame:
        return rows.selectExpr(
            f"'{kind}' AS kind",
            f"{key} AS entity_id",
            f"bigint(coalesce({child_count}, 0)) AS n_children",
        )

    return append_rows(
        to_plan_rows(rollback_rows, "staging_row", "fid", "0"),
        to_plan_rows(
            occurrences.join(ids_to_delete, "id_occurrence"),
            "occurrence",
            "id_occurrence",
            "array_size(countings)",
        ),
        to_plan_rows(
            surveys.join(empty_surveys, "id_releve"),
            "survey",
            "id_releve",
            "array_size(observers)",
        ),
    )


def _get_rollback_ids(plan: DataFrame, kind: str, key: str) -> DataFrame:
    return plan.where(F.col("kind") == kind).select(F.col("entity_id").alias(key))


def remove_rolled_back_entities(
    entities: DataFrame, plan: DataFrame, kind: str, key: str
) -> DataFrame:
    """Return the stored surveys or occurrences that are not in the rollback plan."""
    return find_new_rows(entities, _get_rollback_ids(plan, kind, key), [key])


def reset_rolled_back_rows(staging: DataFrame, plan: DataFrame) -> DataFrame:
    """Clear the import date and store ids of rolled-back staging rows so they can be imported again."""
    rollback_ids = _get_rollback_ids(plan, "staging_row", "fid").withColumn(
        "_undone", F.lit(True)
    )
    null_values = dict.fromkeys(
        ["date_import", "id_releve", "id_occurrence"], F.lit(None)
    )

    def reset_import_state(imported: DataFrame) -> DataFrame:
        return update_where(
            imported.join(rollback_ids, "fid", "left"), F.col("_undone"), null_values
        ).drop("_undone")

    return transform_subset(staging, F.isnotnull("date_import"), reset_import_state)


def reconcile(
    imported: DataFrame, surveys: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return ``(fid, finding)`` for each discrepancy between the imported staging rows and the store."""
    stored = occurrences.selectExpr(
        "id_occurrence",
        """struct(id_releve, cd_nom, coalesce(array_size(countings), 0) AS n_countings,
            transform(array_compact(countings), counting -> array(counting.count_min, counting.count_max)) AS counts
        ) AS stored""",
    )
    duplicate_imports = resolve_fid_claims(
        occurrence_claims(occurrences), "id_occurrence"
    ).where("n_claims > 1")
    rows = imported.select(
        "fid", "id_releve", "id_occurrence", "cd_nom", "count_min", "count_max"
    )
    rows = attach(
        rows, surveys.selectExpr("id_releve", "true AS has_survey"), "id_releve"
    )
    rows = attach(rows, stored, "id_occurrence").join(duplicate_imports, "fid", "left")
    findings = {
        "survey_missing": "has_survey IS NULL",
        "occurrence_missing": "stored IS NULL",
        "imported_twice": "n_claims > 1",
        "survey_differs": "stored IS NOT NULL AND NOT stored.id_releve <=> id_releve",
        "taxon_differs": "stored IS NOT NULL AND NOT stored.cd_nom <=> cd_nom",
        "no_counting": "stored.n_countings = 0",
        "extra_counting": "stored.n_countings > 1",
        "counts_differ": "stored.n_countings > 0 AND NOT array_contains(stored.counts, array(count_min, count_max))",
    }
    return rows.select("fid", F.explode(all_matching_cases(findings)).alias("finding"))


def find_duplicate_surveys(surveys: DataFrame) -> DataFrame:
    """Return ``(id_releve, kept_releve, group_size)`` for each stored survey that has a duplicate."""
    key_columns = [
        name
        for name in (*SURVEY_FIELDS, "hour_min", "hour_max")
        if name != "geom_local"
    ]
    keyed = materialize(
        surveys.select(
            "id_releve", geometry_hash_key("geom_local", *key_columns).alias("looks")
        )
    )
    groups = keyed.groupBy("looks").agg(
        F.expr("min(id_releve) AS kept_releve"), F.expr("count(*) AS group_size")
    )
    return materialize(
        attach(
            keyed, groups.where("group_size > 1"), "looks", "inner", "id_releve"
        ).drop("looks")
    )


def _remap_to_canonical_ids(surveys: DataFrame, duplicates: DataFrame) -> DataFrame:
    return surveys.join(duplicates, "id_releve").withColumn(
        "id_releve", F.col("kept_releve")
    )


def merge_duplicate_observers(surveys: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect the distinct ``observers`` of each duplicate group under its canonical ``id_releve``."""
    survey_observers = explode_observers(
        _remap_to_canonical_ids(surveys, duplicates)
    ).distinct()
    return survey_observers.groupBy("id_releve").agg(
        F.expr("sort_array(collect_list(id_role)) AS observers")
    )


def merge_duplicate_lineage(surveys: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Pair each canonical ``id_releve`` with every distinct ``fid`` in its duplicate group's lineage."""
    return survey_claims(_remap_to_canonical_ids(surveys, duplicates)).distinct()


def merge_surveys(
    surveys: DataFrame, duplicates: DataFrame, observers: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Deduplicate surveys, merging each group's observers and lineage into its canonical survey."""
    deduplicated = find_new_rows(
        surveys, duplicates.where("id_releve != kept_releve"), ["id_releve"]
    )
    updates = materialize(
        collect_sorted_fids(lineage).join(observers, "id_releve", "full")
    )
    merged = update_from(deduplicated, updates, ["id_releve"], "id_releve")
    lineage_update = {
        "additional_fields": set_json_key(
            "additional_fields", SURVEY_LINEAGE_KEY, F.col("fids")
        )
    }
    return update_where(merged, F.isnotnull("fids"), lineage_update).select(
        *surveys.columns
    )


def reassign_occurrences(occurrences: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return all occurrences, with those of duplicate surveys reassigned to the canonical survey."""
    joined = attach(
        occurrences,
        duplicates.select("id_releve", "kept_releve"),
        "id_releve",
        spread_by="id_occurrence",
    )
    return joined.withColumn(
        "id_releve", F.coalesce("kept_releve", "id_releve")
    ).select(*occurrences.columns)


def match_late_rows(sightings: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return ``(fid, id_releve, n_matches)`` for sightings that match a stored survey but are in no survey's lineage."""
    required_columns = ["id_dataset", "id_digitiser", "geom_local", "date_min"]
    join_key = geometry_hash_key(
        "geom_local", "id_dataset", "id_digitiser", "date_min", "hour_min"
    ).alias("outing")
    stored = surveys.dropna(subset=required_columns).groupBy(join_key)
    stored = stored.agg(
        F.expr("min(id_releve) AS id_releve"), F.expr("count(*) AS n_matches")
    )
    incoming = split_date_hours(sightings.dropna(subset=required_columns)).select(
        "fid", join_key
    )
    matched = attach(incoming, stored, "outing", "inner").select(
        "fid", "id_releve", "n_matches"
    )
    return find_new_rows(
        matched, survey_claims(surveys).select("fid").distinct(), ["fid"]
    )
