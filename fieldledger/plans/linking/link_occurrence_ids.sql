-- Each sighting's occurrence id once the claims of stored occurrences are followed.
SELECT fid, coalesce(sighting.id_occurrence, min(claim.id_occurrence) FILTER (id_releve IS NOT NULL)) AS id_occurrence,
    count(claim.id_occurrence) AS n_claims,
    sighting.id_occurrence IS NULL AND id_releve IS NOT NULL AND n_claims > 0 AS newly_linked
FROM occurrence_staging AS sighting LEFT JOIN @occurrence_claims AS claim USING (fid)
GROUP BY fid, id_releve, sighting.id_occurrence
