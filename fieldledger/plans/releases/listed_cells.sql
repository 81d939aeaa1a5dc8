-- Every cell of sighting staging that refers to a list, with what its entry announces.
SELECT fid, column_name, position, id_nomenclature AS old_id, new_id, withdrawn, default_id AS if_withdrawn
FROM @term_cells LEFT JOIN terms USING (id_nomenclature)
UNION ALL
SELECT fid, 'id_dataset', NULL, id_dataset, new_id, withdrawn, id_dataset
FROM occurrence_staging LEFT JOIN registers ON kind = 'dataset' AND entry_id = id_dataset
UNION ALL
SELECT fid, 'cd_hab', NULL, cd_hab, new_id, withdrawn, NULL
FROM occurrence_staging LEFT JOIN registers ON kind = 'habitat' AND entry_id = cd_hab
UNION ALL
SELECT fid, 'id_digitiser', NULL, id_digitiser, new_id, withdrawn, id_digitiser
FROM occurrence_staging LEFT JOIN persons ON id_role = id_digitiser
UNION ALL
SELECT fid, 'cd_nom', NULL, cd_nom, new_id, withdrawn, NULL FROM occurrence_staging LEFT JOIN taxa USING (cd_nom)
