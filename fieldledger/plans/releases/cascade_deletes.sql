-- The rows that withdrawn taxa, datasets and areas take with them.
SELECT 'occurrence_staging' AS table_name, fid AS row_id, 'taxon' AS cause, cd_nom AS withdrawn_id
FROM occurrence_staging JOIN taxa USING (cd_nom) WHERE withdrawn
UNION ALL
SELECT 'dataset_sites', id_cor_dataset_site, if(withdrawn, 'dataset', 'area'), if(withdrawn, id_dataset, id_area)
FROM dataset_sites LEFT JOIN registers ON kind = 'dataset' AND entry_id = id_dataset
WHERE withdrawn OR area_withdrawn
