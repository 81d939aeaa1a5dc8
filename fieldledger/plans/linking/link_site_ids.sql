-- Each transect row's site, by name.
SELECT fid, coalesce(min(entity_id), walk.id_base_site) AS id_base_site,
    min(entity_id) FILTER (cd_nomenclature = 'STERF') AS typed_site, count(entity_id) AS n_matches
FROM transect_staging AS walk
LEFT JOIN stored_monitoring ON kind = 'site' AND entity_name = transect
LEFT JOIN terms ON id_nomenclature = id_type_site
GROUP BY fid, walk.id_base_site
