-- One numbered visit per site, start time and person.
SELECT min(fid) AS visit_fid, row_number() OVER (ORDER BY min(fid)) AS id_base_visit, transect,
    walk.visit_date_min::DATE AS visit_date_min, id_role AS id_digitiser,
    (SELECT min(entry_id) FROM registers WHERE kind = 'module' AND label = 'sterf') AS id_module,
    (SELECT min(entry_id) FROM registers WHERE kind = 'dataset' AND contains(lower(label), 'sterf')) AS id_dataset,
    (SELECT min(id_nomenclature) FROM terms WHERE mnemo_type = 'TECHNIQUE_OBS' AND cd_nomenclature = '59')
        AS id_nomenclature_tech_collect_campanule,
    (SELECT min(id_nomenclature) FROM terms WHERE mnemo_type = 'TYP_GRP' AND cd_nomenclature = 'PASS')
        AS id_nomenclature_grp_typ,
    string_agg(DISTINCT visit_comment, ', ' ORDER BY visit_comment) AS comments
FROM @transect_people AS walk
GROUP BY transect, geom_local, walk.visit_date_min, id_role
