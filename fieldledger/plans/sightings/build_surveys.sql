-- The numbered surveys that the pending sightings form.
WITH sightings AS @sightings_in_surveys
SELECT survey_fid,
    (SELECT coalesce(max(id_releve), 0) FROM stored_surveys)
        + row_number() OVER (ORDER BY first.date_min::DATE NULLS LAST, survey_fid) AS id_releve,
    id_dataset, id_digitiser, coalesce(observers_txt, names) AS observers_txt,
    first.date_min::DATE AS date_min, coalesce(first.date_max, first.date_min)::DATE AS date_max,
    nullif(first.date_min::TIME::VARCHAR, '00:00:00') AS hour_min,
    nullif(coalesce(first.date_max, first.date_min)::TIME::VARCHAR, '00:00:00') AS hour_max,
    place_name, cd_hab, altitude_min, altitude_max, fids
FROM sightings AS first
JOIN (SELECT survey_fid, list(fid ORDER BY fid) AS fids FROM sightings GROUP BY survey_fid) USING (survey_fid)
WHERE fid = survey_fid
