-- Each sighting's survey id once the claims of surveys from staging are followed.
SELECT fid, coalesce(sighting.id_releve, min(claim.id_releve)) AS id_releve, count(claim.id_releve) AS n_claims,
    sighting.id_releve IS NULL AND n_claims > 0 AS newly_linked
FROM occurrence_staging AS sighting
LEFT JOIN (FROM @survey_claims WHERE meta_device_entry = 'qgis') AS claim USING (fid)
GROUP BY fid, sighting.id_releve
