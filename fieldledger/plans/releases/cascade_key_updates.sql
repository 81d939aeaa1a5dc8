-- The cells that renumbered entries change.
SELECT 'occurrence_staging' AS table_name, fid AS row_id, column_name, old_id, new_id FROM @listed_cells WHERE new_id != old_id
UNION ALL
SELECT 'dataset_sites', id_cor_dataset_site, 'id_dataset', id_dataset, new_id
FROM dataset_sites JOIN registers ON kind = 'dataset' AND entry_id = id_dataset AND new_id != id_dataset
UNION ALL
SELECT 'dataset_sites', id_cor_dataset_site, 'id_area', id_area, area_new_id FROM dataset_sites WHERE area_new_id != id_area
