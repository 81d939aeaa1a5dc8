-- The source records with an incomplete or repeated key.
SELECT min(fid) AS first_fid, source_import, id_import,
    CASE WHEN source_import IS NULL OR id_import IS NULL THEN 'null_key' ELSE 'repeated' END AS problem,
    count(*) AS n_rows, count(date_import) AS n_imported,
    count(*) FILTER (import_valid AND date_import IS NULL) AS n_pending, max(fid) AS last_fid
FROM occurrence_staging
GROUP BY source_import, id_import
HAVING problem = 'null_key' OR n_rows > 1
