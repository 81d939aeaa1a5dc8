"""Link transect rows to the groups, sites, visits and observations that already exist in a store.

Each ``link_*_ids`` function returns all staging rows, overwrites the id on matched rows and adds
``n_matches``. Multiple matches resolve to the lowest id, so the joins never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.text import trim_to_null, first_matching_case
from fieldledger.operators.joins import attach, look_up
from fieldledger.operators.lists import get_register_entries
from fieldledger.operators.monitoring import extract_group_name
from fieldledger.operators.protocol import Protocol
from fieldledger.operators.updates import append_rows, update_from
from fieldledger.schemas import MONITORING_IDS
from fieldledger.sources.scratch import materialize

# Matches the tag that an import adds to a comment to record the staging row's fid.
IMPORT_TAG_PATTERN = r"\[import:([0-9]{1,18})\]"

# Maximum n-gram length in the group code index.
MAX_NGRAM_LENGTH = 12


def filter_entities_by_kind(entities: DataFrame, kind: str) -> DataFrame:
    return entities.where(F.col("kind") == kind)


def _match_aggregates(id_column: str) -> list[Column]:
    return [F.min("entity_id").alias(id_column), F.count("*").alias("n_matches")]


def _apply_matches(
    transects: DataFrame, matches: DataFrame, key: list[str]
) -> DataFrame:
    return update_from(transects, matches, key).fillna(0, ["n_matches"])


def link_site_group_ids(
    transects: DataFrame, entities: DataFrame, protocol: Protocol
) -> DataFrame:
    """Link each row to a site group by matching its name prefix against group codes, and add ``match_kind``.

    Matching is case-insensitive and prefers a code equal to the prefix over one that contains it.
    A ``%`` in the prefix is a wildcard for any sequence of characters.
    """
    groups = filter_entities_by_kind(entities, "group").where("entity_code IS NOT NULL")
    codes = materialize(
        groups.groupBy(F.lower("entity_code").alias("code")).agg(
            *_match_aggregates("entity_id")
        )
    )
    names = (
        transects.select("transect")
        .distinct()
        .withColumn("prefix", F.lower(extract_group_name(protocol)))
    )
    names = materialize(
        names.withColumn(
            "pattern", F.expr("btrim(regexp_replace(prefix, '%+', '%'), '%')")
        )
    )
    exact_lookup = codes.selectExpr("code AS prefix", "entity_id AS exact")
    substring_matches = _find_substring_matches(
        names.select("pattern").distinct(), codes
    )

    candidates = attach(
        attach(names, substring_matches, "pattern", "inner", "transect"),
        exact_lookup,
        "prefix",
        spread_by="transect",
    )
    matches = candidates.select(
        "transect",
        F.coalesce("exact", "containing").alias("id_sites_group"),
        first_matching_case({"exact": "exact IS NOT NULL"}, otherwise="contains").alias(
            "match_kind"
        ),
        "n_matches",
    )
    return _apply_matches(transects, materialize(matches), ["transect"]).fillna(
        "none", ["match_kind"]
    )


def _find_substring_matches(patterns: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each pattern's lowest matching group id (``containing``) and ``n_matches``, without a cross join.

    ``codes`` has one row per code, with its lowest group id and group count. Short patterns without wildcards
    are resolved from an n-gram index. Other patterns are compared only with codes containing their rarest n-gram.
    """
    aggregates = F.min("entity_id").alias("containing"), F.sum("n_matches").alias(
        "n_matches"
    )
    positions = codes.selectExpr("*", "explode(sequence(1, length(code) + 1)) AS start")
    ngram_index = materialize(
        positions.selectExpr(
            "*",
            f"explode(sequence(0, least({MAX_NGRAM_LENGTH}, length(code) - start + 1))) AS n",
        )
        .selectExpr("entity_id", "n_matches", "substr(code, start, n) AS piece")
        .distinct()
    )
    frequencies = ngram_index.groupBy("piece").agg(*aggregates)

    is_short_literal = F.expr(
        f"length(pattern) <= {MAX_NGRAM_LENGTH} AND NOT contains(pattern, '%')"
    )
    index_matches = patterns.where(is_short_literal).join(
        frequencies.withColumnRenamed("piece", "pattern"), "pattern"
    )

    ngrams = F.regexp_extract_all("pattern", F.lit(f"[^%]{{1,{MAX_NGRAM_LENGTH}}}"), 0)
    pattern_ngrams = patterns.where(~is_short_literal).withColumn(
        "piece", F.explode(ngrams)
    )
    rarest_ngrams = (
        attach(pattern_ngrams, frequencies, "piece", spread_by="pattern")
        .groupBy("pattern")
        .agg(F.expr("min(struct(coalesce(n_matches, 0), piece)).piece AS piece"))
    )
    candidates = attach(
        ngram_index, materialize(rarest_ngrams), "piece", "inner", spread_by="entity_id"
    )
    like_sql = r"concat('%', regexp_replace(pattern, r'[_\\]', r'\\$0'), '%')"
    candidate_codes = attach(
        candidates,
        codes.select("entity_id", "code"),
        "entity_id",
        "inner",
        spread_by="pattern",
    )
    return append_rows(
        index_matches,
        candidate_codes.where(f"code LIKE {like_sql}")
        .groupBy("pattern")
        .agg(*aggregates),
    )


def link_site_ids(
    transects: DataFrame, entities: DataFrame, terms: DataFrame, protocol: Protocol
) -> DataFrame:
    """Link each row to a site by name, and add ``typed_site``, the lowest matching id of the protocol's site type."""
    site_types = terms.where(F.col("cd_nomenclature") == protocol.site_type_code)
    site_types = site_types.selectExpr(
        "id_nomenclature AS id_type_site", "true AS is_typed"
    )
    sites = look_up(
        filter_entities_by_kind(entities, "site"),
        site_types,
        "id_type_site",
        spread_by="entity_id",
    )
    matches = sites.groupBy(F.col("entity_name").alias("transect")).agg(
        F.expr("min(IF(is_typed, entity_id, NULL)) AS typed_site"),
        *_match_aggregates("id_base_site"),
    )
    return _apply_matches(transects, matches, ["transect"])


def link_visit_ids(
    transects: DataFrame, entities: DataFrame, registers: DataFrame, protocol: Protocol
) -> DataFrame:
    """Link each row to the protocol's visit with the same site and date, and flag whether the id ``changed``."""
    modules = get_register_entries(registers, "module").where(
        F.col("label") == protocol.module_code
    )
    visits = look_up(
        filter_entities_by_kind(entities, "visit"),
        modules.selectExpr("entry_id AS id_module"),
        "id_module",
        "left_semi",
        "entity_id",
    )
    visits = visits.selectExpr(
        "entity_id", "parent_id AS id_base_site", "visit_date_min AS _day"
    )
    sites = filter_entities_by_kind(entities, "site").selectExpr(
        "entity_id AS id_base_site", "entity_name AS transect"
    )
    key = ["id_base_site", "transect", "_day"]
    matches = (
        attach(visits, sites, "id_base_site", "inner", "entity_id")
        .groupBy(*key)
        .agg(*_match_aggregates("id_base_visit"))
    )
    dated_transects = transects.selectExpr(
        "*", "date(visit_date_min) AS _day", "id_base_visit AS _old_visit"
    )
    return _apply_matches(dated_transects, matches, key).selectExpr(
        "* EXCEPT (_day, _old_visit)", "NOT id_base_visit <=> _old_visit AS changed"
    )


def link_observation_ids(transects: DataFrame, entities: DataFrame) -> DataFrame:
    """Link each row to the observation with the same visit and taxon."""
    observations = filter_entities_by_kind(entities, "observation").groupBy(
        F.col("parent_id").alias("id_base_visit"), "cd_nom"
    )
    return _apply_matches(
        transects,
        observations.agg(*_match_aggregates("id_observation")),
        ["id_base_visit", "cd_nom"],
    )


def flag_shared_observations(transects: DataFrame) -> DataFrame:
    """Add a ``shared`` flag that is true when another row has the same observation id."""
    shared_ids = (
        transects.groupBy("id_observation")
        .agg(F.expr("count(*) > 1 AS shared"))
        .where("shared")
    )
    return update_from(transects, shared_ids, ["id_observation"]).fillna(
        False, ["shared"]
    )


def extract_tagged_fids(entities: DataFrame, id_column: str) -> DataFrame:
    """Return ``(id_column, fid)`` for each import tag in the comments that holds a fid in canonical form."""
    tag_values = entities.select(
        id_column,
        F.explode(F.regexp_extract_all("comments", F.lit(r"\[import:(-?[0-9]+)\]"))),
    )
    return (
        tag_values.selectExpr("*", "try_cast(col AS bigint) AS fid")
        .where("string(fid) = col")
        .drop("col")
    )


def extract_comment_links(transects: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each tagged entity's first tagged ``fid``, whether that row is ``linked`` to it, and cleaned comments."""
    tagged = entities.where(F.col("comments").rlike(IMPORT_TAG_PATTERN))
    tagged = remove_tags(
        tagged.withColumn(
            "fid",
            F.regexp_extract("comments", IMPORT_TAG_PATTERN, 1).try_cast("bigint"),
        )
    )
    min_entity_ids = tagged.groupBy("kind", "fid").agg(
        F.min("entity_id").alias("entity_id")
    )
    matches = min_entity_ids.join(transects, "fid", "left_semi").selectExpr(
        "kind", "entity_id", "true AS linked"
    )
    return tagged.join(matches, ["kind", "entity_id"], "left").selectExpr(
        "kind", "entity_id", "fid", "linked IS TRUE AS linked", "comments"
    )


def apply_comment_links(transects: DataFrame, links: DataFrame) -> DataFrame:
    """Write each linked entity's id to the staging column for its kind."""
    id_exprs = (
        F.expr(f"min(IF(kind = '{kind}', entity_id, NULL)) AS {name}")
        for kind, name in MONITORING_IDS.items()
    )
    return update_from(
        transects, links.where("linked").groupBy("fid").agg(*id_exprs), ["fid"]
    )


def remove_tags(entities: DataFrame) -> DataFrame:
    """Strip import tags from the comments, leaving untagged comments unchanged."""
    comments = F.col("comments")
    return entities.withColumn(
        "comments",
        F.when(
            comments.rlike(IMPORT_TAG_PATTERN),
            trim_to_null(F.regexp_replace(comments, IMPORT_TAG_PATTERN, "")),
        ).otherwise(comments),
    )
