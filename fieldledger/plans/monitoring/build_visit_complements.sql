-- Each visit's number, year, hour, surroundings and weather.
SELECT min(fid) AS visit_fid, min(num_passage) AS num_passage, min(annee) AS annee,
    visit_date_min::TIME::VARCHAR AS heure_min,
    string_agg(DISTINCT os_1, ', ' ORDER BY os_1) AS occ_sol,
    string_agg(DISTINCT os_2, ', ' ORDER BY os_2) AS occ_sol_detail,
    string_agg(DISTINCT hab_1, ', ' ORDER BY hab_1) AS hab_1,
    string_agg(DISTINCT hab_2, ', ' ORDER BY hab_2) AS hab_2,
    if(count(hab_2) > 0, 'Oui', 'Non') AS lisiere,
    string_agg(DISTINCT tp, ', ' ORDER BY tp) AS id_nomenclature_tp,
    string_agg(DISTINCT cn, ', ' ORDER BY cn) AS id_nomenclature_cn,
    string_agg(DISTINCT vt, ', ' ORDER BY vt) AS id_nomenclature_vt
FROM @transect_people
GROUP BY transect, geom_local, visit_date_min, id_role
