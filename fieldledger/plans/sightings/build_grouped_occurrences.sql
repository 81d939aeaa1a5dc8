-- The occurrences that result when sightings which differ only in their counts share one.
SELECT min(fid) AS occurrence_fid, survey_fid, cd_nom, coalesce(nom_cite, nom_valide) AS nom_cite,
    count(*) AS n_countings, sum(count_min)::BIGINT AS total_min, sum(count_max)::BIGINT AS total_max,
    list(fid ORDER BY fid) AS fids
FROM @sightings_in_surveys AS sighting LEFT JOIN taxa USING (cd_nom)
GROUP BY survey_fid, cd_nom, coalesce(sighting.nom_cite, nom_valide), coalesce(meta_v_taxref, 17),
    determiner, non_digital_proof, comment,
    id_nomenclature_obs_technique, id_nomenclature_determination_method, id_nomenclature_bio_condition,
    id_nomenclature_bio_status, id_nomenclature_behaviour, id_nomenclature_naturalness,
    id_nomenclature_observation_status, id_nomenclature_source_status, id_nomenclature_exist_proof
