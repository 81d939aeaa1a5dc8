-- The list entries that would make a lookup fail or be ambiguous.
WITH entries(list_name, entry_id, label, scope, new_id) AS (
    SELECT 'person', id_role, nom_role || ' ' || prenom_role, NULL, new_id FROM persons
    UNION ALL SELECT 'taxon', cd_nom, nom_valide, NULL, new_id FROM taxa
    UNION ALL SELECT 'term', id_nomenclature, label_default, mnemo_type, new_id FROM terms
    UNION ALL SELECT kind, entry_id, label, NULL, new_id FROM registers
)
SELECT list_name, entry_id, 'no_label' AS problem FROM entries WHERE coalesce(trim(label, ' '), '') = ''
UNION ALL
SELECT list_name, entry_id, 'shared_label' FROM entries WHERE trim(label, ' ') != ''
QUALIFY count(*) OVER (PARTITION BY list_name, scope, lower(trim(label, ' '))) > 1
UNION ALL
SELECT list_name, entry_id, 'unlisted_new_id' FROM entries AS e
WHERE new_id IS NOT NULL AND NOT EXISTS (FROM entries WHERE list_name = e.list_name AND entry_id = e.new_id)
UNION ALL
SELECT 'dataset_site', id_cor_dataset_site, 'unknown_dataset' FROM dataset_sites
WHERE id_dataset NOT IN (SELECT entry_id FROM registers WHERE kind = 'dataset')
UNION ALL
SELECT 'dataset_site', id_cor_dataset_site, 'no_shape' FROM @site_shapes WHERE NOT usable
UNION ALL
SELECT 'dataset_site', id_cor_dataset_site, 'repeated_pair' FROM dataset_sites
QUALIFY row_number() OVER (PARTITION BY id_area, id_dataset ORDER BY id_cor_dataset_site) > 1
