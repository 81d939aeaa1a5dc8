-- Each transect row's visit, by site and day.
WITH visits AS (
    SELECT visit.entity_id, visit.parent_id, visit.visit_date_min AS visit_day, site.entity_name
    FROM stored_monitoring AS visit JOIN stored_monitoring AS site ON site.kind = 'site' AND site.entity_id = visit.parent_id
    WHERE visit.kind = 'visit' AND visit.id_module IN (SELECT entry_id FROM registers WHERE kind = 'module' AND label = 'sterf')
)
SELECT fid, coalesce(min(entity_id), walk.id_base_visit) AS id_base_visit, count(entity_id) AS n_matches,
    n_matches > 0 AND min(entity_id) IS DISTINCT FROM walk.id_base_visit AS changed
FROM transect_staging AS walk
LEFT JOIN visits ON parent_id = id_base_site AND entity_name = transect AND visit_day = visit_date_min::DATE
GROUP BY fid, walk.id_base_visit
