-- The ids behind each line's labels.
WITH lines AS (SELECT DISTINCT * FROM inventory_sheets),
ids AS (
    SELECT list_name, nullif(lower(trim(label, ' ')), '') AS label, min(id) AS id
    FROM (
        SELECT 'person' AS list_name, nom_role || ' ' || prenom_role AS label, id_role AS id FROM persons
        UNION ALL SELECT kind, label, entry_id FROM registers
        UNION ALL SELECT mnemo_type, label_default, id_nomenclature FROM terms
    )
    GROUP BY ALL
),
defaults AS (SELECT mnemo_type, min(id_nomenclature) AS id FROM terms WHERE is_default GROUP BY ALL),
teams AS (
    SELECT workbook, line_no, list_sort(list_distinct(list(id))) AS observers, count(*) - count(id) AS n_unknown
    FROM (SELECT workbook, line_no, lower(trim(unnest(string_split(observer_labels, ';')), ' ')) AS entry FROM lines)
    LEFT JOIN ids ON list_name = 'person' AND label = entry
    WHERE entry != ''
    GROUP BY ALL
)
SELECT workbook, line_no,
    (SELECT id FROM ids WHERE list_name = 'dataset' AND label = lower(trim(dataset_label, ' '))) AS id_dataset,
    (SELECT id FROM ids WHERE list_name = 'person' AND label = lower(trim(digitiser_label, ' '))) AS id_digitiser,
    coalesce(observers, []) AS observers, coalesce(n_unknown, 0) AS n_unknown_observers,
    CASE WHEN trim(grp_typ_label, ' ') != ''
        THEN (SELECT id FROM ids WHERE list_name = 'TYP_GRP' AND label = lower(trim(grp_typ_label, ' ')))
        ELSE (SELECT id FROM defaults WHERE mnemo_type = 'TYP_GRP') END AS id_nomenclature_grp_typ,
    CASE WHEN trim(life_stage_label, ' ') != ''
        THEN (SELECT id FROM ids WHERE list_name = 'STADE_VIE' AND label = lower(trim(life_stage_label, ' ')))
        ELSE (SELECT id FROM defaults WHERE mnemo_type = 'STADE_VIE') END AS id_nomenclature_life_stage
FROM lines LEFT JOIN teams USING (workbook, line_no)
