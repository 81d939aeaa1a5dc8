"""Individual steps of a transect import. Each runs on all staging rows, without validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fieldledger.functions.json_fields import to_json_object
from fieldledger.functions.shapes import first_vertex
from fieldledger.operators import monitoring, people
from fieldledger.operators.monitoring import RunningAggregate, build_id_literals
from fieldledger.operators.numbering import assign_ids
from fieldledger.operators.protocol import BUTTERFLY_TRANSECTS, Field, Protocol
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import resolve_output_folder
from fieldledger.sources.tables import Tables


def _build_sites_from_staging(tables: Tables, protocol: Protocol) -> DataFrame:
    return monitoring.build_sites(
        tables.transect_staging.withColumn("site_key", monitoring.site_key()), protocol
    )


def _with_visit_key(tables: Tables, protocol: Protocol) -> DataFrame:
    return monitoring.with_visit_key(tables.transect_staging, tables.persons, protocol)


def build_site_groups(
    spark: SparkSession, data_dir: str, protocol: Protocol = BUTTERFLY_TRANSECTS
) -> DataFrame:
    """Derive site groups from transect name prefixes and assign their ids."""
    tables = Tables(spark, data_dir)
    groups, protocol_ids = run_concurrently(
        spark,
        lambda: assign_ids(
            monitoring.build_site_groups(tables.transect_staging, protocol),
            "id_sites_group",
            ["group_fid"],
        ),
        lambda: protocol.ids(registers=tables.registers),
    )
    return groups.select(
        "group_fid",
        "id_sites_group",
        "sites_group_name",
        *build_id_literals(protocol_ids, "id_module"),
        "n_transects",
        "n_rows",
    )


def build_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Write one site per transect name and geometry, with an id and both projections, and return each start point."""
    tables = Tables(spark, data_dir)
    sites, protocol_ids = run_concurrently(
        spark,
        lambda: assign_ids(
            _build_sites_from_staging(tables, protocol).select(
                "site_fid", "transect", "geom_local"
            ),
            "id_base_site",
            ["site_fid"],
        ),
        lambda: protocol.ids(tables.registers, tables.terms),
    )
    site_records = (
        resolve_output_folder(spark, out_dir)
        .table("sites")
        .write(monitoring.to_site_records(sites, protocol, protocol_ids, "site_fid"))
    )
    return site_records.withColumn("start", first_vertex("geom_4326")).selectExpr(
        "site_fid",
        "id_base_site",
        "base_site_name",
        "base_site_code",
        "id_type_site",
        "start.x AS start_lon",
        "start.y AS start_lat",
    )


def build_site_complements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Aggregate all land cover and habitats recorded for each site, and write them as one JSON object per site."""
    fields = _build_sites_from_staging(Tables(spark, data_dir), protocol).select(
        "site_fid", "transect", *RunningAggregate.of_site(protocol).json_fields()
    )
    return _write_with_json(fields, protocol.site_fields, out_dir, "site_complements")


def _write_with_json(
    entities: DataFrame, json_keys: Iterable[str], out_dir: str | None, table_name: str
) -> DataFrame:
    complements = entities.withColumn("data", to_json_object(*json_keys))
    return (
        resolve_output_folder(entities.sparkSession, out_dir)
        .table(table_name)
        .write(complements)
        .drop("data")
    )


def latest_site_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest known land cover and habitats rather than all recorded values."""
    latest_fields = {
        name: Field(name, "latest") for name in ("os_1", "os_2", "hab_1", "hab_2")
    }
    protocol = replace(
        BUTTERFLY_TRANSECTS,
        site_fields={"last_visit": Field("visit_date_min", "largest"), **latest_fields},
    )
    return _build_sites_from_staging(Tables(spark, data_dir), protocol).select(
        "site_fid", "transect", *RunningAggregate.of_site(protocol).json_fields()
    )


def build_visits(
    spark: SparkSession, data_dir: str, protocol: Protocol = BUTTERFLY_TRANSECTS
) -> DataFrame:
    """Build one visit per site, start time and person, with an id and the protocol's dataset and terms."""
    tables = Tables(spark, data_dir)
    base_protocol = replace(protocol, visit_fields={})
    visits, protocol_ids = run_concurrently(
        spark,
        lambda: assign_ids(
            monitoring.build_visits(
                _with_visit_key(tables, base_protocol), base_protocol
            ),
            "id_base_visit",
            ["visit_fid"],
        ),
        lambda: protocol.ids(tables.registers, tables.terms),
    )
    return monitoring.to_visit_records(
        visits, base_protocol, protocol_ids, "visit_fid", "transect"
    ).select(
        "visit_fid",
        "id_base_visit",
        "transect",
        "visit_date_min",
        "id_digitiser",
        "id_module",
        "id_dataset",
        *protocol.visit_terms,
        "comments",
    )


def build_visit_complements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Aggregate each visit's number, year, hour, weather, land cover and habitats, and write them as one JSON object."""
    visits = monitoring.build_visits(
        _with_visit_key(Tables(spark, data_dir), protocol), protocol
    )
    fields = visits.select(
        "visit_fid", *RunningAggregate.of_visit(protocol).json_fields()
    )
    return _write_with_json(fields, protocol.visit_fields, out_dir, "visit_complements")


def latest_visit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's weather, land cover and habitats, using the latest value when its rows conflict."""
    latest_fields = {
        name: Field(name, "latest")
        for name in ("tp", "cn", "vt", "os_1", "os_2", "hab_1", "hab_2")
    }
    protocol = replace(BUTTERFLY_TRANSECTS, visit_fields=latest_fields)
    visits = monitoring.build_visits(
        _with_visit_key(Tables(spark, data_dir), protocol), protocol
    )
    fields = RunningAggregate.of_visit(protocol).json_fields()
    return visits.select(
        "visit_fid", "transect", "visit_date_min", "id_digitiser", *fields
    )


def build_visit_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each team's transect walk into a single visit and list its observers."""
    walks = _with_visit_key(
        Tables(spark, data_dir), replace(BUTTERFLY_TRANSECTS, visit_per_observer=False)
    )
    return monitoring.build_visit_teams(walks).withColumnRenamed(
        "visit_fid", "walk_fid"
    )


def build_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Write one observation per row, with ids ordered by taxon name and a complement holding its count and fixed terms."""
    tables = Tables(spark, data_dir)
    observations = tables.transect_staging.select(
        *monitoring.get_observation_columns(protocol)
    )
    observations, protocol_ids = run_concurrently(
        spark,
        lambda: monitoring.assign_observation_ids(observations),
        lambda: protocol.ids(terms=tables.terms),
    )
    resolve_output_folder(spark, out_dir).write_tables(
        {
            "observations": monitoring.to_observation_records(observations, "fid"),
            "observation_complements": monitoring.observation_complements(
                observations, protocol, protocol_ids
            ),
        }
    )
    return monitoring.to_observation_records(observations, "fid", "observed.*").select(
        "fid",
        "id_observation",
        "cd_nom",
        "comments",
        "obs_comment",
        *protocol.observation_fields,
        *build_id_literals(protocol_ids, *protocol.observation_terms),
    )


def match_determiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the determiner names on transect rows to people, and suggest a match where an import would find none."""
    tables = Tables(spark, data_dir)
    return people.match_determiners(tables.transect_staging, tables.persons)


def consolidate_transect_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the versions of each transect across name and geometry changes, which an import stores as separate sites."""
    return monitoring.cluster_related_sites(Tables(spark, data_dir).transect_staging)
