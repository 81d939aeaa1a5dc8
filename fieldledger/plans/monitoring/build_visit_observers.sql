-- The people on each walk.
SELECT walk_fid, id_role, count(*) AS n_rows, id_role = first_role AS is_digitiser
FROM (
    SELECT id_role, min(fid) OVER walk AS walk_fid, min(id_role) OVER walk AS first_role
    FROM @transect_people
    WINDOW walk AS (PARTITION BY transect, geom_local, visit_date_min)
)
WHERE id_role IS NOT NULL
GROUP BY ALL
