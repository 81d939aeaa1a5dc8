-- The site whose shape each pending, shapeless sighting takes.
WITH candidates AS (
    SELECT *, count(DISTINCT id_area) OVER (PARTITION BY id_dataset) AS n_areas
    FROM @site_shapes
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY id_dataset ORDER BY id_area, id_cor_dataset_site) = 1
)
SELECT fid, id_area, geom.type AS shape_type, len(vertices) AS n_vertices, coalesce(n_areas, 0) AS n_areas
FROM occurrence_staging LEFT JOIN candidates USING (id_dataset)
WHERE import_valid AND date_import IS NULL AND geom_local IS NULL
