-- The true counts that the size estimate approximates.
SELECT id_dataset, count(*) AS n_rows,
    count(DISTINCT (id_digitiser, observers_txt, date_min, date_max, place_name, cd_hab, altitude_min, altitude_max,
        grp_method, meta_device_entry, id_module, geom_local, id_nomenclature_tech_collect_campanule,
        id_nomenclature_grp_typ, id_nomenclature_geo_object_nature)) AS n_surveys,
    count(DISTINCT geom_local) FILTER (altitude_min IS NULL OR altitude_max IS NULL) AS n_shapes,
    count(DISTINCT cd_nom) AS n_taxa
FROM occurrence_staging
WHERE import_valid AND date_import IS NULL AND id_releve IS NULL
GROUP BY id_dataset
