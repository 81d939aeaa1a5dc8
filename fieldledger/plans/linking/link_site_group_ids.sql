-- Each transect row's group, by comparing its name's prefix with every stored code.
WITH walks AS (SELECT fid, id_sites_group, lower(string_split(transect, '_')[1]) AS prefix FROM transect_staging),
matches AS (
    SELECT prefix, min(entity_id) FILTER (lower(entity_code) = prefix) AS equal, min(entity_id) AS containing, count(*) AS n
    FROM (SELECT DISTINCT prefix FROM walks)
    JOIN stored_monitoring ON kind = 'group' AND lower(entity_code) LIKE '%' || prefix || '%'
    GROUP BY prefix
)
SELECT fid, coalesce(equal, containing, id_sites_group) AS id_sites_group,
    CASE WHEN equal IS NOT NULL THEN 'exact' WHEN n > 0 THEN 'contains' ELSE 'none' END AS match_kind,
    coalesce(n, 0) AS n_matches
FROM walks LEFT JOIN matches USING (prefix)
