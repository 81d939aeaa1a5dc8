-- Sighting staging with each shape's vertices, and whether it can be placed on the map.
SELECT *,
    flatten(flatten([piece.rings FOR piece IN geom_local.pieces])) AS vertices,
    len([v FOR v IN vertices IF isfinite(v.x) AND isfinite(v.y)]) = len(vertices) AS finite,
    (geom_local.srid = 2154 AND len(vertices) > 0 AND finite) IS TRUE AS usable,
    (import_valid AND date_import IS NULL) IS TRUE AS pending
FROM occurrence_staging
