-- The sightings that lose a habitat, survey or occurrence id.
SELECT fid, CASE WHEN withdrawn IS NOT TRUE THEN sighting.cd_hab END AS cd_hab, survey.id_releve, occurrence.id_occurrence,
    date_import,
    (withdrawn IS TRUE)::INTEGER + (survey.id_releve IS DISTINCT FROM sighting.id_releve)::INTEGER
        + (occurrence.id_occurrence IS DISTINCT FROM sighting.id_occurrence)::INTEGER AS n_cleared
FROM occurrence_staging AS sighting
LEFT JOIN registers ON kind = 'habitat' AND entry_id = sighting.cd_hab
LEFT JOIN stored_surveys AS survey ON survey.id_releve = sighting.id_releve
LEFT JOIN stored_occurrences AS occurrence ON occurrence.id_occurrence = sighting.id_occurrence
WHERE n_cleared > 0
