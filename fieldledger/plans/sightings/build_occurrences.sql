-- One numbered occurrence per pending sighting without one.
SELECT fid,
    (SELECT coalesce(max(id_occurrence), 0) FROM stored_occurrences)
        + row_number() OVER (ORDER BY id_releve NULLS LAST, fid) AS id_occurrence,
    id_releve, cd_nom, coalesce(nom_cite, nom_valide) AS nom_cite, coalesce(meta_v_taxref, 17) AS meta_v_taxref,
    determiner, non_digital_proof, comment,
    id_nomenclature_obs_technique, id_nomenclature_determination_method, id_nomenclature_bio_condition,
    id_nomenclature_bio_status, id_nomenclature_behaviour, id_nomenclature_naturalness,
    id_nomenclature_observation_status, id_nomenclature_source_status, id_nomenclature_exist_proof
FROM occurrence_staging AS sighting LEFT JOIN taxa USING (cd_nom)
WHERE import_valid AND date_import IS NULL AND sighting.id_occurrence IS NULL
