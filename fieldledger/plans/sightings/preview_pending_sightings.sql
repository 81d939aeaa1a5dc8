-- What the import's defaults make of each pending sighting.
SELECT fid, sighting.date_min::DATE AS date_min, coalesce(sighting.date_max, sighting.date_min)::DATE AS date_max,
    nullif(sighting.date_min::TIME::VARCHAR, '00:00:00') AS hour_min,
    nullif(coalesce(sighting.date_max, sighting.date_min)::TIME::VARCHAR, '00:00:00') AS hour_max,
    coalesce(observers_txt, names) AS observers_txt, altitude_min,
    coalesce(altitude_max, CASE WHEN geom_local.type = 'Point' THEN altitude_min END) AS altitude_max,
    coalesce(nom_cite, nom_valide) AS nom_cite, coalesce(meta_v_taxref, 17) AS meta_v_taxref,
    if(presence, 'présence', 'dénombrement') AS presence
FROM occurrence_staging AS sighting JOIN @observer_names USING (fid) LEFT JOIN taxa USING (cd_nom)
