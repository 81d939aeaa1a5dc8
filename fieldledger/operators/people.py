"""Resolve person ids to names, and match free-text names to person records."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.text import first_matching_case, normalize_label, person_name
from fieldledger.functions.workflow import team
from fieldledger.operators.joins import attach, is_small, look_up
from fieldledger.operators.numbering import assign_ids, get_max_id
from fieldledger.sources.scratch import materialize


def resolve_team_names(sightings: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each distinct ``team`` with its sorted, deduplicated member ``names`` and ``n_unnamed``.

    The same teams recur frequently, so the result is much smaller than the sightings table.
    """
    members = (
        sightings.select(team().alias("team"))
        .distinct()
        .select("team", F.explode_outer("team").alias("id_role"))
    )
    named = look_up(
        members,
        persons.select("id_role", person_name().alias("name")),
        "id_role",
        spread_by="team",
    )
    return materialize(
        named.groupBy("team").agg(
            F.expr("sort_array(collect_set(name)) AS names"),
            F.expr("count(id_role) - count(name) AS n_unnamed"),
        )
    )


def with_team(sightings: DataFrame, teams: DataFrame) -> DataFrame:
    """Add each sighting's ``team`` and join the output of ``resolve_team_names``.

    Large teams account for most distinct teams. When they exceed the broadcast threshold, only their
    sightings are shuffled.
    """
    df = sightings.withColumn("team", team())
    is_large_team = F.size("team") > 2
    if is_small(teams) or not is_small(
        small_teams := materialize(teams.where(~is_large_team))
    ):
        return attach(df, teams, "team")
    large_team_sightings = attach(
        df.where(is_large_team), teams.where(is_large_team), "team"
    )
    return attach(df.where(~is_large_team), small_teams, "team").unionByName(
        large_team_sightings
    )


def match_people(
    df: DataFrame, name_column: str, persons: DataFrame, spread_by: str = "fid"
) -> DataFrame:
    """Match names to people case-insensitively, adding the lowest matching ``id_role`` and ``n_matches``."""
    name_lookup = persons.groupBy(F.lower(person_name()).alias("_name")).agg(
        F.min("id_role").alias("id_role"), F.count("*").alias("n_matches")
    )
    matched = look_up(
        df.withColumn("_name", F.lower(name_column)),
        name_lookup,
        "_name",
        spread_by=spread_by,
    )
    return matched.selectExpr(
        *df.columns, "id_role", "coalesce(n_matches, 0) AS n_matches"
    )


def match_determiners(transects: DataFrame, persons: DataFrame) -> DataFrame:
    """Match each distinct determiner to a person or, if unmatched, suggest one by ignoring accents and word order."""
    determiners = (
        transects.where("determiner IS NOT NULL")
        .groupBy("determiner")
        .agg(F.count("*").alias("n_rows"))
    )
    matched = match_people(determiners, "determiner", persons, spread_by="determiner")
    suggestions = persons.groupBy(_normalize_name(person_name()).alias("loose")).agg(
        F.min("id_role").alias("suggested_role")
    )
    with_fallback_key = matched.withColumn(
        "loose", _normalize_name(F.expr("IF(id_role IS NULL, determiner, NULL)"))
    )
    return look_up(
        with_fallback_key, suggestions, "loose", spread_by="determiner"
    ).select("determiner", "n_rows", "n_matches", "id_role", "suggested_role")


def resolve_person_names(raw_names: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each distinct ``typed_name`` with its ``n_uses``, match ``outcome`` and resolved person.

    A name is ``known`` if it matches an existing person case-insensitively, or a ``variant`` if it matches when
    accents, hyphens and word order are also ignored. An unmatched name is ``incomplete`` if it has no space, and
    ``added`` otherwise. Added names that are variants of each other are deduplicated into one new person, using
    the most frequent spelling and treating its last word as the first name.
    """
    name_counts = raw_names.groupBy(F.trim("typed_name").alias("typed_name")).agg(
        F.count("*").alias("n_uses")
    )
    names = name_counts.withColumns(
        {
            "known": normalize_label("typed_name"),
            "variant": _normalize_name(F.col("typed_name")),
        }
    )
    full_name = F.concat_ws(" ", "nom_role", "prenom_role")
    person = F.struct("id_role", "nom_role", "prenom_role")
    for rule, match_key in (
        ("known", normalize_label(full_name)),
        ("variant", _normalize_name(full_name)),
    ):
        person_lookup = (
            persons.withColumn(rule, match_key)
            .groupBy(rule)
            .agg(F.min(person).alias(f"{rule}_person"))
        )
        names = look_up(names, person_lookup, rule, spread_by="typed_name")
    cases = {rule: f"{rule}_person IS NOT NULL" for rule in ("known", "variant")}
    outcome = first_matching_case(
        cases | {"incomplete": "NOT contains(typed_name, ' ')"}, otherwise="added"
    )
    names = materialize(names.withColumn("outcome", outcome)).where(
        "variant IS NOT NULL"
    )

    canonical_spelling = F.expr(
        "min_by(typed_name, struct(-n_uses, typed_name)) AS spelling"
    )
    new_persons = (
        names.where("outcome = 'added'")
        .groupBy("variant", "outcome")
        .agg(canonical_spelling)
    )
    new_persons = assign_ids(
        new_persons, "id_role", ["spelling"], get_max_id(persons, "id_role")
    )
    new_persons = new_persons.withColumn(
        "prenom_role", F.substring_index("spelling", " ", -1)
    )
    new_persons = new_persons.withColumn(
        "nom_role", F.expr("left(spelling, length(spelling) - length(prenom_role) - 1)")
    )
    names = names.join(
        new_persons.select("variant", "outcome", person.alias("new_person")),
        ["variant", "outcome"],
        "left",
    )
    names = names.withColumn(
        "person", F.coalesce("known_person", "variant_person", "new_person")
    )
    return names.select("typed_name", "n_uses", "outcome", "person.*")


def _normalize_name(name: Column) -> Column:
    """Lowercase a name, strip its accents and sort its words. Return null if it has no words."""

    @F.arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        """Apply Unicode NFD normalization, for which Spark has no built-in function."""
        return pc.utf8_normalize(values, "NFD")

    words = F.regexp_extract_all(
        F.regexp_replace(normalize_nfd(F.lower(name)), r"\p{M}", ""), F.lit("[^ -]+"), 0
    )
    return F.regexp_substr(F.array_join(F.sort_array(words), " "), F.lit("(?s).+"))
