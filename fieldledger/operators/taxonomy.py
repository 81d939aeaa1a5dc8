"""Match entered names to taxa and resolve superseded taxa to their current replacements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.text import first_matching_case, normalize_label
from fieldledger.operators.graphs import resolve_chains
from fieldledger.operators.joins import look_up, get_shuffle_partitions
from fieldledger.sources.scratch import materialize


def crosswalk_taxa(lines: DataFrame, taxa: DataFrame) -> DataFrame:
    """Resolve each sheet line's ``cd_nom`` to a taxon id, and add ``matched_by`` and ``n_candidates``.

    Match precedence is the entered id, then the regional checklist name, then the valid name.
    """
    parsed_id = (
        r"IF(trim(cd_nom) RLIKE r'^[0-9]{1,18}\z', try_cast(cd_nom AS bigint), NULL)"
    )
    keyed = lines.withColumns(
        {"_id": F.expr(parsed_id), "_name": normalize_label("taxon_name")}
    )
    for join_key, lookup in (
        (
            "_id",
            taxa.selectExpr(
                "cd_nom AS _id",
                f"{_match_struct_sql('cd_nom', 'given', '1L')} AS _given",
            ),
        ),
        ("_name", _build_name_lookup(taxa, F.explode("local_names"), "checklist")),
        ("_name", _build_name_lookup(taxa, F.col("nom_valide"), "valid_name")),
    ):
        keyed = look_up(keyed, lookup, join_key, spread_by="line_no")
    best_match = f"coalesce(_given, _checklist, _valid_name, {_match_struct_sql('bigint(NULL)', 'none', '0L')})"
    return keyed.withColumn("_best", F.expr(best_match)).select(
        *lines.drop("cd_nom").columns, "_best.*"
    )


def match_cited_taxa(sightings: DataFrame, taxa: DataFrame) -> DataFrame:
    """Match ``nom_cite`` to a taxon, adding ``cited_cd_nom``, ``matched_by`` and ``n_candidates``.

    Match precedence is the regional checklist name, then the valid name, then the valid name without authors.
    """
    rules = {
        "checklist": F.explode("local_names"),
        "valid_name": F.col("nom_valide"),
        "bare_name": F.substring_index("nom_valide", "(", 1),
    }
    keyed = sightings.withColumn("_name", normalize_label("nom_cite"))
    for rule, name_col in rules.items():
        keyed = look_up(keyed, _build_name_lookup(taxa, name_col, rule), "_name")
    best_match = F.coalesce(
        *(f"_{rule}" for rule in rules),
        F.expr(_match_struct_sql("bigint(NULL)", "none", "0L")),
    )
    return keyed.withColumn("_best", best_match).selectExpr(
        *sightings.columns,
        "_best.cd_nom AS cited_cd_nom",
        "_best.matched_by",
        "_best.n_candidates",
    )


def _build_name_lookup(taxa: DataFrame, name_col: Column, rule: str) -> DataFrame:
    names = (
        taxa.select("cd_nom", name_col.alias("name"))
        .select("cd_nom", normalize_label("name").alias("_name"))
        .distinct()
    )
    return names.groupBy("_name").agg(
        F.expr(f"{_match_struct_sql('min(cd_nom)', rule, 'count(*)')} AS _{rule}")
    )


def _match_struct_sql(taxon_id: str, rule: str, n_candidates: str) -> str:
    return f"named_struct('cd_nom', {taxon_id}, 'matched_by', '{rule}', 'n_candidates', {n_candidates})"


def suggest_taxa(lines: DataFrame, taxa: DataFrame, max_distance: int = 2) -> DataFrame:
    """Suggest the closest known name within ``max_distance`` edits for each unmatched taxon name.

    Known names are split into ``max_distance + 1`` segments. Within that edit distance, at least one segment
    is unchanged and only slightly shifted, so an equi-join on segments finds every fuzzy match without a
    cross join (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    names = taxa.select(
        "cd_nom",
        F.explode(F.expr("array_append(coalesce(local_names, array()), nom_valide)")),
    )
    known_names = names.groupBy(normalize_label("col").alias("suggested_name")).agg(
        F.min("cd_nom").alias("cd_nom")
    )
    known_names = materialize(known_names.where("suggested_name IS NOT NULL"))
    input_names = lines.groupBy(normalize_label("taxon_name").alias("typed_name")).agg(
        F.count("*").alias("n_lines")
    )
    unmatched = look_up(
        input_names.where("typed_name IS NOT NULL").repartition(
            get_shuffle_partitions(lines.sparkSession), "typed_name"
        ),
        known_names.selectExpr("suggested_name AS typed_name"),
        "typed_name",
        "left_anti",
        spread_by="typed_name",
    )

    n_segments = max_distance + 1
    start = f"int(known_length * part DIV {n_segments})"
    length = f"int(known_length * (part + 1) DIV {n_segments}) - {start}"
    segments = known_names.selectExpr(
        "*",
        "length(suggested_name) AS known_length",
        f"explode(sequence(0, {max_distance})) AS part",
    )
    segments = segments.withColumn(
        "letters", F.expr(f"substr(suggested_name, {start} + 1, {length})")
    )
    # Prune the probes: for some unchanged segment, the edits on each side never outnumber the segments on that side.
    offsets = range(-max_distance, max_distance + 1)
    alignments = ", ".join(
        f"({length_diff}, {segment_index}, {shift})"
        for length_diff in offsets
        for segment_index in range(n_segments)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_distance - segment_index
    )
    probes = (
        unmatched.selectExpr(
            "*", f"inline(array({alignments})) AS (growth, part, shift)"
        )
        .withColumn("known_length", F.expr("length(typed_name) - growth"))
        .withColumn(
            "letters", F.expr(f"substr(typed_name, {start} + shift + 1, {length})")
        )
    )
    candidates = look_up(
        probes, segments, ["known_length", "part", "letters"], spread_by="typed_name"
    )
    scored = candidates.withColumn(
        "distance", F.levenshtein("typed_name", "suggested_name", max_distance)
    )
    nearest = F.expr(
        "min(IF(distance >= 0, struct(distance, cd_nom, suggested_name), NULL)) AS nearest"
    )
    return (
        scored.groupBy("typed_name", "n_lines")
        .agg(nearest)
        .select(
            "typed_name",
            "n_lines",
            "nearest.suggested_name",
            "nearest.cd_nom",
            "nearest.distance",
        )
    )


def resolve_replacement_chains(taxa: DataFrame) -> DataFrame:
    """Follow each superseded taxon's replacement chain, returning ``final_cd_nom``, ``hops`` and ``outcome``."""
    chains = resolve_chains(
        taxa.where("new_id IS NOT NULL").selectExpr("cd_nom AS start", "new_id AS end")
    )
    resolved = look_up(
        chains,
        taxa.selectExpr("cd_nom AS end", "withdrawn IS TRUE AS withdrawn"),
        "end",
        spread_by="start",
    )
    outcome = first_matching_case(
        {
            "cycle": "end IS NULL",
            "unlisted": "withdrawn IS NULL",
            "withdrawn": "withdrawn",
        },
        otherwise="current",
    )
    return resolved.select(
        F.col("start").alias("cd_nom"),
        F.col("end").alias("final_cd_nom"),
        "hops",
        outcome.alias("outcome"),
    )
