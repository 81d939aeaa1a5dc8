-- Each transect row's observation, by visit and taxon.
SELECT *, count(id_observation) OVER (PARTITION BY id_observation) > 1 AS shared
FROM (
    SELECT fid, coalesce(min(entity_id), walk.id_observation) AS id_observation, count(entity_id) AS n_matches
    FROM transect_staging AS walk
    LEFT JOIN stored_monitoring AS stored ON kind = 'observation' AND parent_id = id_base_visit AND stored.cd_nom = walk.cd_nom
    GROUP BY fid, walk.id_observation
)
