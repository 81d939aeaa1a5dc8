-- The pending sightings whose outing is stored already, without them.
SELECT fid, min(survey.id_releve) AS id_releve, count(*) AS n_matches
FROM occurrence_staging AS sighting
JOIN stored_surveys AS survey
    ON survey.id_dataset = sighting.id_dataset AND survey.id_digitiser = sighting.id_digitiser
    AND survey.geom_local IS NOT DISTINCT FROM sighting.geom_local AND survey.date_min = sighting.date_min::DATE
    AND hour_min IS NOT DISTINCT FROM nullif(sighting.date_min::TIME::VARCHAR, '00:00:00')
WHERE import_valid AND date_import IS NULL AND sighting.id_releve IS NULL AND sighting.geom_local IS NOT NULL
    AND fid NOT IN (SELECT fid FROM @survey_claims)
GROUP BY fid
