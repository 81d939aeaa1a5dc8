-- The sightings without an occurrence.
SELECT fid, id_dataset, cd_nom,
    CASE WHEN date_import IS NOT NULL THEN 'orphaned' WHEN NOT pending THEN 'draft'
        WHEN id_releve IS NOT NULL THEN 'survey_linked' ELSE 'pending' END AS state,
    CASE WHEN usable THEN (list_min([v.x FOR v IN vertices]) + list_max([v.x FOR v IN vertices])) / 2 END AS x,
    CASE WHEN usable THEN (list_min([v.y FOR v IN vertices]) + list_max([v.y FOR v IN vertices])) / 2 END AS y
FROM @sighting_shapes
WHERE id_occurrence IS NULL
