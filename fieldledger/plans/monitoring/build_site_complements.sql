-- All land cover and habitats noted for each site.
SELECT min(fid) AS site_fid, transect,
    string_agg(DISTINCT os_1, ', ' ORDER BY os_1) AS occ_sol,
    string_agg(DISTINCT os_2, ', ' ORDER BY os_2) AS occ_sol_detail,
    string_agg(DISTINCT hab_1, ', ' ORDER BY hab_1) AS hab_1,
    string_agg(DISTINCT hab_2, ', ' ORDER BY hab_2) AS hab_2,
    if(count(hab_2) > 0, 'Oui', 'Non') AS lisiere
FROM transect_staging
GROUP BY transect, geom_local
