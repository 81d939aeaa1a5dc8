-- The choices that the entry workbook offers.
SELECT DISTINCT *
FROM (
    SELECT 'dataset' AS list_name, entry_id, label FROM registers
    WHERE kind = 'dataset' AND entry_id IN (SELECT id_dataset FROM dataset_sites)
    UNION ALL SELECT 'person', id_role, nom_role || ' ' || prenom_role FROM persons WHERE contributor AND active
    UNION ALL SELECT 'checklist', cd_nom, unnest(local_names) FROM taxa
    UNION ALL SELECT mnemo_type, id_nomenclature, label_default FROM terms WHERE active AND mnemo_type IN ('TYP_GRP', 'STADE_VIE')
)
WHERE label IS NOT NULL
