-- What a release makes of each sighting.
WITH cells AS (SELECT *, CASE WHEN withdrawn THEN if_withdrawn ELSE coalesce(new_id, old_id) END AS id FROM @listed_cells),
kept AS (
    SELECT fid, if(bool_or(id IS DISTINCT FROM old_id), 'changed', 'same') AS action,
        count(*) FILTER (withdrawn AND column_name IN ('id_dataset', 'id_digitiser')) > 0 AS blocked,
        max(id) FILTER (column_name = 'id_dataset') AS id_dataset,
        max(id) FILTER (column_name = 'id_digitiser') AS id_digitiser,
        max(id) FILTER (column_name = 'cd_nom') AS cd_nom,
        max(id) FILTER (column_name = 'cd_hab') AS cd_hab,
        list(id ORDER BY position) FILTER (position IS NOT NULL) AS term_ids
    FROM cells
    GROUP BY fid
    HAVING count(*) FILTER (withdrawn AND column_name = 'cd_nom') = 0
)
SELECT fid, coalesce(action, 'deleted') AS action, kept.* EXCLUDE (fid, action) FROM occurrence_staging LEFT JOIN kept USING (fid)
