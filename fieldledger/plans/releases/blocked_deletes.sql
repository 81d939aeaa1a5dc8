-- The withdrawn datasets and people that are still in use.
SELECT kind, entry_id, count(*) AS n_rows, count(*) FILTER (import_valid AND date_import IS NULL) AS n_pending,
    min(fid) AS first_fid
FROM (
    SELECT kind, entry_id, fid, import_valid, date_import
    FROM occurrence_staging JOIN registers ON kind = 'dataset' AND entry_id = id_dataset AND withdrawn
    UNION ALL
    SELECT 'person', id_role, fid, import_valid, date_import
    FROM occurrence_staging JOIN persons ON id_role = id_digitiser AND withdrawn
)
GROUP BY ALL
