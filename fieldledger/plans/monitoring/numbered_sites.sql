-- One numbered site per name and line, with the start of that line still in metres.
SELECT min(fid) AS site_fid, row_number() OVER (ORDER BY min(fid)) AS id_base_site, transect AS base_site_name,
    CASE WHEN transect IS NOT NULL THEN concat('T', string_split(transect, '_')[2]) END AS base_site_code,
    (SELECT min(id_nomenclature) FROM terms
        WHERE cd_nomenclature = 'STERF' AND EXISTS (FROM registers WHERE kind = 'module' AND label = 'sterf')) AS id_type_site,
    any_value(vertices[1].x) FILTER (usable) AS start_x, any_value(vertices[1].y) FILTER (usable) AS start_y
FROM @transect_shapes
GROUP BY transect, geom_local
