-- Where each replaced taxon's chain ends, found by walking back from the ends one step at a time.
WITH RECURSIVE replaced AS (SELECT cd_nom, new_id FROM taxa WHERE new_id IS NOT NULL),
chains AS (
    SELECT cd_nom, new_id AS final_cd_nom, 1 AS hops FROM replaced WHERE new_id NOT IN (SELECT cd_nom FROM replaced)
    UNION ALL
    SELECT replaced.cd_nom, final_cd_nom, hops + 1 FROM replaced JOIN chains ON new_id = chains.cd_nom
)
SELECT fid, sighting.cd_nom, final_cd_nom, hops, CASE
    WHEN hops IS NULL THEN 'cycle' WHEN last.cd_nom IS NULL THEN 'unlisted'
    WHEN last.withdrawn THEN 'withdrawn' ELSE 'current' END AS outcome
FROM occurrence_staging AS sighting
JOIN replaced USING (cd_nom)
LEFT JOIN chains USING (cd_nom)
LEFT JOIN taxa AS last ON last.cd_nom = final_cd_nom
