-- The pending sightings without a survey, each with the first fid of the survey it would join.
SELECT sighting.*, names, min(fid) OVER (PARTITION BY
    id_dataset, id_digitiser, observers_txt, date_min, date_max, place_name, cd_hab, altitude_min, altitude_max,
    grp_method, meta_device_entry, id_module, geom_local, id_nomenclature_tech_collect_campanule,
    id_nomenclature_grp_typ, id_nomenclature_geo_object_nature, names) AS survey_fid
FROM occurrence_staging AS sighting JOIN @observer_names USING (fid)
WHERE id_releve IS NULL
