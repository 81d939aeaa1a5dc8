-- Every broken constraint of sighting staging.
WITH row_rules AS (
    SELECT fid, unnest([
        ('required', 'id_dataset', id_dataset IS NULL),
        ('required', 'id_digitiser', id_digitiser IS NULL),
        ('required', 'date_min', date_min IS NULL),
        ('required', 'cd_nom', cd_nom IS NULL),
        ('required', 'count_min', count_min IS NULL),
        ('required', 'count_max', count_max IS NULL),
        ('range', 'altitude_max', altitude_max < altitude_min),
        ('range', 'date_max', date_max < date_min),
        ('range', 'count_min', count_min < 0),
        ('range', 'count_max', count_max < greatest(count_min, 0)),
        ('foreign_key', 'id_dataset',
            id_dataset IS NOT NULL AND id_dataset NOT IN (SELECT entry_id FROM registers WHERE kind = 'dataset')),
        ('foreign_key', 'cd_hab',
            cd_hab IS NOT NULL AND cd_hab NOT IN (SELECT entry_id FROM registers WHERE kind = 'habitat')),
        ('foreign_key', 'id_digitiser', id_digitiser IS NOT NULL AND id_digitiser NOT IN (SELECT id_role FROM persons)),
        ('foreign_key', 'cd_nom', cd_nom IS NOT NULL AND cd_nom NOT IN (SELECT cd_nom FROM taxa)),
        ('foreign_key', 'id_releve', id_releve IS NOT NULL AND id_releve NOT IN (SELECT id_releve FROM stored_surveys)),
        ('foreign_key', 'id_occurrence',
            id_occurrence IS NOT NULL AND id_occurrence NOT IN (SELECT id_occurrence FROM stored_occurrences)),
        ('domain', 'meta_device_entry', length(meta_device_entry) > 50),
        ('domain', 'geom_local', geom_local IS NOT NULL AND (geom_local.srid IS DISTINCT FROM 2154 OR NOT finite))
    ]) AS verdict
    FROM @sighting_shapes
),
term_rules AS (
    SELECT fid, column_name, CASE
        WHEN cell.id_nomenclature IS NULL THEN 'required'
        WHEN terms.id_nomenclature IS NULL THEN 'foreign_key'
        WHEN mnemo_type IS DISTINCT FROM term_type THEN 'term_type' END AS rule
    FROM @term_cells AS cell LEFT JOIN terms ON terms.id_nomenclature = cell.id_nomenclature
)
SELECT fid, verdict[1] AS rule, verdict[2] AS column_name FROM row_rules WHERE verdict[3]
UNION ALL
SELECT fid, rule, column_name FROM term_rules WHERE rule IS NOT NULL
