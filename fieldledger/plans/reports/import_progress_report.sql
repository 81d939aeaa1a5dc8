-- The rows in each state per file, per dataset and in all.
SELECT CASE grouping(id_dataset, source_import) WHEN 0 THEN 'file' WHEN 1 THEN 'dataset' ELSE 'all' END AS grain,
    id_dataset, source_import, count(*) AS n_rows,
    count(*) FILTER (state = 'imported') AS n_imported, count(*) FILTER (state = 'draft') AS n_draft,
    count(*) FILTER (state = 'started') AS n_started, count(*) FILTER (state = 'waiting') AS n_waiting,
    count(DISTINCT cd_nom) AS n_taxa, max(date_import) AS last_import
FROM (
    SELECT *, CASE WHEN date_import IS NOT NULL THEN 'imported' WHEN import_valid IS NOT TRUE THEN 'draft'
        WHEN coalesce(id_releve, id_occurrence) IS NOT NULL THEN 'started' ELSE 'waiting' END AS state
    FROM occurrence_staging
)
GROUP BY ROLLUP (id_dataset, source_import)
