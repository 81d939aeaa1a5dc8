-- The latest land cover and habitats noted for each site.
SELECT min(fid) AS site_fid, transect, max(visit_date_min) AS last_visit,
    any_value(COLUMNS('^(os|hab)_') ORDER BY visit_date_min DESC NULLS LAST, fid DESC)
FROM transect_staging
GROUP BY transect, geom_local
