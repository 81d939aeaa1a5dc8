-- Each pending sighting's observers by name.
WITH pending AS (FROM occurrence_staging WHERE import_valid AND date_import IS NULL),
members AS (SELECT DISTINCT fid, unnest(coalesce(observers, [id_digitiser])) AS id_role FROM pending),
named AS (SELECT fid, id_role, nom_role || ' ' || prenom_role AS name FROM members LEFT JOIN persons USING (id_role))
SELECT fid, string_agg(DISTINCT name, ', ' ORDER BY name) AS names,
    count(id_role) AS n_ids, count(id_role) FILTER (name IS NULL) AS n_unnamed
FROM pending LEFT JOIN named USING (fid)
GROUP BY fid
