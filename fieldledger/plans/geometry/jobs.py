"""Jobs that validate, repair, reproject and spatially join sighting and site geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.geojson import to_geojson
from fieldledger.functions.json_fields import LOSSLESS_WRITE_OPTIONS, to_json_object
from fieldledger.functions.projection import reproject_to_wgs84
from fieldledger.functions.shapes import area, vertex_count
from fieldledger.functions.workflow import is_pending
from fieldledger.operators.spatial import audit, repair, sites, terrain
from fieldledger.operators.spatial.segments import pieces, rings
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize, resolve_output_folder
from fieldledger.sources.tables import Tables


def audit_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sighting's geometry is valid, with the reason if it is not."""
    return audit.audit_geometries(Tables(spark, data_dir).occurrence_staging)


def repair_geometries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging with invalid geometries repaired, quarantine the unrepairable rows, and report on both."""
    rows = repair.repair_geometries(Tables(spark, data_dir).occurrence_staging)
    out_folder = resolve_output_folder(spark, out_dir)
    _, invalid = run_concurrently(
        spark,
        lambda: out_folder.table("occurrence_staging").write(
            rows.where("NOT beyond_repair").drop("fault", "beyond_repair")
        ),
        lambda: materialize(rows.where("fault IS NOT NULL")),
    )
    out_folder.table("quarantine").write(
        invalid.where("beyond_repair").drop("beyond_repair")
    )
    invalid = invalid.withColumn("shape", F.expr("IF(beyond_repair, NULL, geom_local)"))
    return invalid.select(
        "fid",
        F.expr("IF(beyond_repair, 'quarantined', 'repaired') AS status"),
        F.expr("array_max(shape.pieces.dim) AS dimension"),
        area("shape").alias("area"),
        F.to_json("shape", LOSSLESS_WRITE_OPTIONS).alias("repaired"),
    )


def reproject_geometries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging with usable geometries reprojected to WGS 84 as ``geom_4326``, and return their vertices."""
    staging = Tables(spark, data_dir).occurrence_staging.withColumn(
        "geom_4326", reproject_to_wgs84("geom_local")
    )
    written = (
        resolve_output_folder(spark, out_dir).table("occurrence_staging").write(staging)
    )
    vertices = rings(pieces(written, "geom_4326", ["fid"])).selectExpr(
        "*", "posexplode(ring) AS (vertex_no, vertex)"
    )
    positions = (
        f"{name} + 1 AS {name}" for name in ("piece_no", "ring_no", "vertex_no")
    )
    return vertices.selectExpr("fid", *positions, "vertex.x AS lon", "vertex.y AS lat")


def export_worklist_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export sightings without an occurrence as a newline-delimited GeoJSON layer in WGS 84.

    A sighting that cannot be reprojected becomes a feature with a null geometry. Returns the features.
    """
    unlinked = Tables(spark, data_dir).occurrence_staging.where("id_occurrence IS NULL")
    properties = to_json_object(
        "import_valid",
        "id_dataset",
        "date_min",
        "cd_nom",
        "nom_cite",
        "count_min",
        "count_max",
    )
    template = '{"type":"Feature","id":%s,"properties":%s,"geometry":%s}'
    feature = F.format_string(
        template, "fid", properties, F.coalesce(to_geojson("geom_4326"), F.lit("null"))
    )
    features = unlinked.withColumn(
        "geom_4326", reproject_to_wgs84("geom_local")
    ).select("fid", feature.alias("feature"))
    features.select("feature").write.text(
        (resolve_output_folder(spark, out_dir) / "worklist.geojsonl").path
    )
    return features


def fill_altitudes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill pending rows' missing altitudes from the terrain model, write staging, and return the pending rows.

    ``conflict`` flags rows whose resulting maximum altitude is below their minimum.
    """
    tables = Tables(spark, data_dir)
    filled = terrain.fill_altitudes(
        tables.occurrence_staging, tables.terrain_cells, is_pending()
    )
    written = (
        resolve_output_folder(spark, out_dir).table("occurrence_staging").write(filled)
    )
    return written.where(is_pending()).selectExpr(
        "fid",
        "altitude_min",
        "altitude_max",
        "(altitude_max < altitude_min) IS TRUE AS conflict",
    )


def fill_geometry_from_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill pending rows that have no geometry from their dataset's site, write staging, and return those rows."""
    tables = Tables(spark, data_dir)
    staging = tables.occurrence_staging
    filled = sites.fill_geometry_from_site(staging, tables.dataset_sites, is_pending())
    resolve_output_folder(spark, out_dir).table("occurrence_staging").write(filled)
    rows_with_site = sites.with_main_site(
        staging.where(is_pending() & F.isnull("geom_local")), tables.dataset_sites
    )
    geometry_columns = F.col("geom.type").alias("shape_type"), vertex_count(
        "geom"
    ).alias("n_vertices")
    return rows_with_site.select("fid", "id_area", *geometry_columns, "n_areas")


def site_altitude_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the altitude range of every mapped site, for use in whole-site inventories."""
    tables = Tables(spark, data_dir)
    return terrain.compute_site_altitude_ranges(
        tables.dataset_sites, tables.terrain_cells
    )


def check_given_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List point sightings whose entered altitude disagrees with the terrain model. Imports do not check this."""
    tables = Tables(spark, data_dir)
    return terrain.find_altitude_mismatches(
        tables.occurrence_staging, tables.terrain_cells
    )


def locate_sightings_in_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sighting to the mapped areas it intersects, flagging those that belong to its own dataset."""
    tables = Tables(spark, data_dir)
    return sites.locate_in_sites(tables.occurrence_staging, tables.dataset_sites)


def sightings_outside_own_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the point sightings well outside their dataset's areas: the position or the dataset is likely wrong."""
    tables = Tables(spark, data_dir)
    return sites.find_outside_own_site(tables.occurrence_staging, tables.dataset_sites)
