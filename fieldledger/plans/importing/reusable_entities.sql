-- For each transect row that a merge accepts, the stored entities that it reuses.
WITH ours AS (
    FROM stored_monitoring WHERE id_module = (SELECT min(entry_id) FROM registers WHERE kind = 'module' AND label = 'sterf')
),
sited AS (
    SELECT walk.*, (SELECT min(entity_id) FROM ours
        WHERE kind = 'site' AND entity_name = transect AND ours.geom_local IS NOT DISTINCT FROM walk.geom_local) AS stored_site
    FROM transect_staging AS walk ANTI JOIN @validate_transect_staging USING (fid)
    WHERE id_observation IS NULL
)
SELECT fid,
    (SELECT min(entity_id) FROM ours WHERE kind = 'group' AND entity_name = split_part(transect, '_', 1)) AS stored_group,
    stored_site,
    (SELECT min(entity_id) FROM ours
        WHERE kind = 'visit' AND parent_id = stored_site AND ours.visit_date_min = sited.visit_date_min::DATE) AS stored_visit,
    (SELECT min(entity_id) FROM stored_monitoring
        WHERE kind = 'observation' AND contains(comments, '[import:') AND contains(comments, '[import:' || fid || ']'))
        AS stored_observation
FROM sited
