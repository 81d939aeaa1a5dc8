-- Each transect row's status and the site and visit that it joins, without their generated ids.
WITH accepted AS (
    SELECT fid, prefix AS sites_group_name, min(fid) OVER (PARTITION BY transect, geom_local) AS site_fid,
        min(fid) OVER (PARTITION BY transect, geom_local, visit_date_min, id_role) AS visit_fid, id_role AS id_digitiser,
        (SELECT min(entry_id) FROM registers WHERE kind = 'dataset' AND contains(lower(label), 'sterf')) AS id_dataset,
        (SELECT min(entry_id) FROM registers WHERE kind = 'module' AND label = 'sterf') AS id_module
    FROM @transect_people ANTI JOIN @validate_transect_staging USING (fid)
)
SELECT fid, if(site_fid IS NULL, 'rejected', 'imported') AS status, accepted.* EXCLUDE (fid)
FROM transect_staging LEFT JOIN accepted USING (fid)
