-- How the store differs from what the imported rows should have left.
SELECT fid, verdict[1] AS finding
FROM (
    SELECT fid, occurrence.id_occurrence IS NOT NULL AS found, coalesce(len(countings), 0) AS n, unnest([
        ('survey_missing', survey.id_releve IS NULL),
        ('occurrence_missing', NOT found),
        ('imported_twice', fid IN (SELECT fid FROM @occurrence_claims GROUP BY fid HAVING count(*) > 1)),
        ('survey_differs', found AND occurrence.id_releve IS DISTINCT FROM sighting.id_releve),
        ('taxon_differs', found AND occurrence.cd_nom IS DISTINCT FROM sighting.cd_nom),
        ('no_counting', found AND n = 0),
        ('extra_counting', n > 1),
        ('counts_differ', n > 0 AND len([c FOR c IN countings IF c IS NOT NULL
            AND c.count_min IS NOT DISTINCT FROM sighting.count_min AND c.count_max IS NOT DISTINCT FROM sighting.count_max]) = 0)
    ]) AS verdict
    FROM occurrence_staging AS sighting
    LEFT JOIN stored_surveys AS survey ON survey.id_releve = sighting.id_releve
    LEFT JOIN stored_occurrences AS occurrence ON occurrence.id_occurrence = sighting.id_occurrence
    WHERE date_import IS NOT NULL
)
WHERE verdict[2]
