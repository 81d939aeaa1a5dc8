-- The weather and surroundings last noted on each visit.
SELECT min(fid) AS visit_fid, transect, visit_date_min, id_role AS id_digitiser,
    any_value(COLUMNS('^(tp|cn|vt|os_.|hab_.)$') ORDER BY fid DESC)
FROM @transect_people
GROUP BY transect, geom_local, visit_date_min, id_role
