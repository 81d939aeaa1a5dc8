-- How far a stopped import got with each pending row whose survey is stored.
WITH traced AS (
    SELECT fid, coalesce(observers, [id_digitiser]) AS team,
        coalesce(id_releve, (SELECT min(id_releve) FROM @survey_claims WHERE fid = sighting.fid)) AS id_releve,
        coalesce((SELECT id_occurrence FROM stored_occurrences WHERE id_occurrence = sighting.id_occurrence),
            (SELECT min(id_occurrence) FROM @occurrence_claims WHERE fid = sighting.fid)) AS stored_occurrence
    FROM occurrence_staging AS sighting
    WHERE import_valid AND date_import IS NULL
)
SELECT fid, id_releve, stored_occurrence,
    NOT EXISTS (FROM stored_occurrences WHERE id_occurrence = stored_occurrence AND list_count(countings) > 0) AS counting_added,
    list_unique([person FOR person IN team IF NOT list_contains(coalesce(observers, []), person)])::BIGINT AS observers_missing
FROM traced JOIN stored_surveys USING (id_releve)
