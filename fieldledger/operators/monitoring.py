"""Normalize flat transect rows into site groups, sites, visits and observations, with their JSON complements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.clock import format_time_of_day
from fieldledger.functions.json_fields import to_json_object
from fieldledger.functions.keys import hash_key, geometry_hash_key
from fieldledger.functions.projection import reproject_to_wgs84
from fieldledger.functions.shapes import is_usable
from fieldledger.functions.text import normalize_label
from fieldledger.operators.graphs import connected_components, relabel
from fieldledger.operators.joins import attach
from fieldledger.operators.numbering import assign_ids
from fieldledger.operators.people import match_people
from fieldledger.operators.protocol import AGGREGATIONS, Field, Protocol
from fieldledger.operators.vocabulary import id_literal
from fieldledger.sources.scratch import materialize

Ids = Mapping[str, int | None]


class RunningAggregate:
    """Mergeable aggregation state for a site or visit, stored in a single struct column."""

    def __init__(
        self,
        column: str,
        fields: Mapping[str, Field],
        meta_fields: Mapping[str, Field],
        protocol: Protocol,
    ):
        self.column = column
        self._json_keys = list(fields)
        self._fields = {
            "first_fid": Field("fid", "smallest"),
            "n_rows": Field("1", "total"),
            **meta_fields,
            **fields,
        }
        self._recency = ", ".join(protocol.recency)

    @classmethod
    def of_site(cls, protocol: Protocol) -> RunningAggregate:
        return cls("site_tally", protocol.site_fields, {}, protocol)

    @classmethod
    def of_visit(cls, protocol: Protocol) -> RunningAggregate:
        return cls(
            "visit_tally",
            protocol.visit_fields,
            {"comments": Field("visit_comment")},
            protocol,
        )

    def of_rows(self) -> Column:
        """Return an aggregate expression that computes the state from staging rows."""
        return self._struct(
            AGGREGATIONS[aggregation].tally.format(value=value, recency=self._recency)
            for value, aggregation in self._fields.values()
        )

    def merged(self) -> Column:
        """Return an aggregate expression that merges partial states."""
        return self._struct(self._apply("merge", name) for name in self._fields)

    def result(self, name: str) -> Column:
        return F.expr(self._apply("result", name)).alias(name)

    def json_fields(self) -> list[Column]:
        return [self.result(name) for name in self._json_keys]

    def _apply(self, template: str, name: str) -> str:
        return getattr(AGGREGATIONS[self._fields[name].summary], template).format(
            tally=f"{self.column}.`{name}`"
        )

    def _struct(self, exprs) -> Column:
        fields_sql = ", ".join(
            f"{expr} AS `{name}`" for name, expr in zip(self._fields, exprs)
        )
        return F.expr(f"struct({fields_sql}) AS {self.column}")


def extract_group_name(protocol: Protocol) -> Column:
    return F.regexp_extract("transect", protocol.name_format, 1).alias(
        "sites_group_name"
    )


def site_key(name_column: str = "transect") -> Column:
    """Return a hash key that identifies a site by its name and line geometry."""
    return geometry_hash_key("geom_local", name_column)


def with_visit_key(
    transects: DataFrame, persons: DataFrame, protocol: Protocol
) -> DataFrame:
    """Add the matched person's ``id_role``, ``visit_time`` as a string, ``site_key`` and ``visit_key``."""
    observer_columns = ["id_role"] if protocol.visit_per_observer else []
    return (
        match_people(transects, "determiner", persons)
        .drop("n_matches")
        .withColumns(
            {
                "visit_time": format_time_of_day(F.col("visit_date_min")),
                "site_key": site_key(),
            }
        )
        .withColumn(
            "visit_key", hash_key("site_key", "visit_date_min", *observer_columns)
        )
    )


def build_site_groups(transects: DataFrame, protocol: Protocol) -> DataFrame:
    """Return one row per site group name, with its minimum fid as ``group_fid`` and its transect and row counts."""
    transect_stats = transects.groupBy("transect").agg(
        F.min("fid").alias("fid"), F.count("*").alias("n_rows")
    )
    return transect_stats.groupBy(extract_group_name(protocol)).agg(
        F.min("fid").alias("group_fid"),
        F.count("transect").alias("n_transects"),
        F.sum("n_rows").alias("n_rows"),
    )


def build_sites(keyed_transects: DataFrame, protocol: Protocol) -> DataFrame:
    """Return one row per ``site_key``, with its minimum fid as ``site_fid`` and its aggregation state."""
    sites = keyed_transects.groupBy("site_key").agg(
        F.expr("min(fid) AS site_fid"),
        F.expr("any_value(transect) AS transect"),
        F.expr("any_value(geom_local) AS geom_local"),
        RunningAggregate.of_site(protocol).of_rows(),
    )
    return sites.select("*", extract_group_name(protocol))


def build_visits(keyed_transects: DataFrame, protocol: Protocol) -> DataFrame:
    """Return one row per ``visit_key``, with its minimum fid as ``visit_fid``, digitiser and aggregation state."""
    return keyed_transects.groupBy(
        "visit_key", "site_key", "transect", "visit_date_min"
    ).agg(
        F.expr("min(fid) AS visit_fid"),
        F.coalesce(F.min("id_role"), id_literal(protocol.default_digitiser)).alias(
            "id_digitiser"
        ),
        RunningAggregate.of_visit(protocol).of_rows(),
    )


def build_visit_teams(keyed_transects: DataFrame) -> DataFrame:
    """Return each visit's matched people, keyed by ``visit_fid``. The lowest person id is the digitiser."""
    members = keyed_transects.groupBy("visit_key", "id_role").agg(
        F.min("fid").alias("fid"), F.count("*").alias("n_rows")
    )
    # Window partitions stay small: a visit has at most one row per known person.
    visit_window = "OVER (PARTITION BY visit_key)"
    return members.selectExpr(
        f"min(fid) {visit_window} AS visit_fid",
        "id_role",
        "n_rows",
        f"id_role = min(id_role) {visit_window} AS is_digitiser",
    ).where("id_role IS NOT NULL")


def assign_observation_ids(transects: DataFrame, after: int = 0) -> DataFrame:
    return assign_ids(transects, "id_observation", ["nom_complet", "fid"], after)


def build_id_literals(ids: Ids, *names: str) -> list[Column]:
    return [id_literal(ids[name]).alias(name) for name in names]


def _null_comments_column() -> Column:
    return F.expr("string(NULL) AS comments")


def to_group_records(groups: DataFrame, ids: Ids, *extra_columns: str) -> DataFrame:
    code = F.col("sites_group_name").alias("sites_group_code")
    return groups.select(
        "id_sites_group",
        "sites_group_name",
        code,
        *build_id_literals(ids, "id_module"),
        _null_comments_column(),
        *extra_columns,
    )


def to_site_records(
    sites: DataFrame, protocol: Protocol, ids: Ids, *extra_columns: str
) -> DataFrame:
    code = F.concat(
        F.lit(protocol.code_prefix),
        F.regexp_extract("transect", protocol.name_format, 2),
    )
    return sites.select(
        "id_base_site",
        F.col("transect").alias("base_site_name"),
        code.alias("base_site_code"),
        *build_id_literals(ids, "id_type_site", "id_module"),
        "geom_local",
        reproject_to_wgs84("geom_local").alias("geom_4326"),
        _null_comments_column(),
        *extra_columns,
    )


def to_visit_records(
    visits: DataFrame, protocol: Protocol, ids: Ids, *extra_columns: str
) -> DataFrame:
    return visits.select(
        "id_base_visit",
        F.col("visit_date_min").cast("date"),
        F.col("visit_date_min").alias("visit_start"),
        "id_digitiser",
        *build_id_literals(ids, "id_module", "id_dataset", *protocol.visit_terms),
        RunningAggregate.of_visit(protocol).result("comments"),
        *extra_columns,
    )


def to_complement_records(
    entities: DataFrame, id_column: str, aggregate: RunningAggregate
) -> DataFrame:
    """Return each entity's JSON ``data`` and the aggregation state that later batches merge into."""
    return entities.select(
        id_column,
        to_json_object(*aggregate.json_fields()).alias("data"),
        aggregate.column,
    )


def get_observation_columns(protocol: Protocol) -> list[Column | str]:
    """Return the staging columns needed to build observation, complement and detail records."""
    struct_columns = (
        F.struct(*(F.expr(expr).alias(key) for key, expr in fields.items())).alias(name)
        for name, fields in (
            ("observed", protocol.observation_fields),
            ("detail", protocol.detail_fields),
        )
        if fields
    )
    return ["fid", "cd_nom", "nom_complet", "obs_comment", *struct_columns]


def to_observation_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "id_observation",
        "cd_nom",
        "nom_complet AS comments",
        "obs_comment",
        *extra_columns,
    )


def observation_complements(df: DataFrame, protocol: Protocol, ids: Ids) -> DataFrame:
    fields = (F.col("observed")[key].alias(key) for key in protocol.observation_fields)
    return df.select(
        "id_observation",
        to_json_object(
            *fields, *build_id_literals(ids, *protocol.observation_terms)
        ).alias("data"),
    )


def observation_details(df: DataFrame, protocol: Protocol, after: int = 0) -> DataFrame:
    """Build a detail record with a sequential id for each observation that has a non-null detail field."""
    with_details = df.where(
        " OR ".join(f"detail.`{key}` IS NOT NULL" for key in protocol.detail_fields)
    )
    details = with_details.select(
        "id_observation", to_json_object("detail.*").alias("data")
    )
    return assign_ids(details, "id_observation_detail", ["id_observation"], after)


def cluster_related_sites(transects: DataFrame) -> DataFrame:
    """Cluster sites related by renames or geometry edits, returning each site's cluster and its latest name.

    Each site adds an edge from the first site with its name to the first site with its geometry. This gives
    the same connected components as linking all matching pairs, with only one edge per site.
    """
    valid_transects = transects.where(
        is_usable("geom_local") & (F.trim("transect") != "")
    )
    sites = materialize(
        valid_transects.groupBy(
            "transect", geometry_hash_key("geom_local").alias("line")
        )
        .agg(
            F.expr("min(fid) AS site_fid"),
            F.expr("max(struct(visit_date_min, fid)) AS last_row"),
        )
        .withColumn("name", normalize_label("transect"))
    )
    edges = sites
    for key, endpoint in (("name", "a"), ("line", "b")):
        edges = attach(
            edges,
            sites.groupBy(key).agg(F.min("site_fid").alias(endpoint)),
            key,
            spread_by="site_fid",
        )
    members = relabel(
        edges, "a", connected_components(edges.select("a", "b")), spread_by="site_fid"
    )
    members = materialize(members.select("site_fid", "transect", "last_row", "a"))
    clusters = members.groupBy("a").agg(
        F.expr("min(site_fid) AS family_fid"),
        F.expr("count(*) AS family_size"),
        F.expr("max_by(transect, last_row) AS current_name"),
    )
    return attach(members, clusters, "a", spread_by="site_fid").drop("a", "last_row")
