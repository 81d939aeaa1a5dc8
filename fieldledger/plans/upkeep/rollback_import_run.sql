-- What undoing the latest import affects.
WITH undone AS (FROM occurrence_staging WHERE date_import = (SELECT max(date_import) FROM occurrence_staging)),
removed AS (
    FROM stored_occurrences
    WHERE id_occurrence IN (SELECT id_occurrence FROM undone)
        OR id_occurrence IN (SELECT id_occurrence FROM @occurrence_claims WHERE fid IN (SELECT fid FROM undone))
)
SELECT 'staging_row' AS kind, fid AS entity_id, 0::BIGINT AS n_children FROM undone
UNION ALL
SELECT 'occurrence', id_occurrence, coalesce(len(countings), 0) FROM removed
UNION ALL
SELECT 'survey', id_releve, coalesce(len(observers), 0) FROM stored_surveys
WHERE id_releve IN (SELECT id_releve FROM undone)
    AND id_releve NOT IN (SELECT id_releve FROM stored_occurrences ANTI JOIN removed USING (id_occurrence))
